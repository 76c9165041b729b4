-- uses: yearly_periods
SELECT symbol, year + 1 AS first_missing_year, next_report - 1 AS last_missing_year,
    next_report - year - 1 AS missing_years
FROM (
    SELECT *, lead(year) OVER (PARTITION BY symbol ORDER BY year) AS next_report FROM yearly_periods
)
WHERE next_report > year + 1
