-- uses: company_periods
SELECT id, symbol, name, sector, year, net_margin_pct
FROM company_periods
QUALIFY row_number() OVER (PARTITION BY year ORDER BY -net_margin, symbol, fiscal_year, id) <= 5
