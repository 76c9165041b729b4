-- Each company's periods in its own latest year.
-- uses: company_periods
SELECT * FROM company_periods QUALIFY year = max(year) OVER (PARTITION BY symbol)
