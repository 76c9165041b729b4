-- Each symbol's last period of every calendar year.
-- uses: kpi_periods
SELECT * FROM kpi_periods
QUALIFY row_number() OVER (PARTITION BY symbol, year ORDER BY fiscal_year DESC, id DESC) = 1
