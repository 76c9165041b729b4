-- uses: yearly_periods
SELECT symbol, count(*)::INT AS year_count, exp(regr_slope(ln(revenue), year)) AS growth_factor,
    forecast_year, exp(regr_intercept(ln(revenue), year - forecast_year)) AS forecast_revenue
FROM (
    SELECT *, max(year) OVER (PARTITION BY symbol) + 1 AS forecast_year
    FROM yearly_periods
    WHERE revenue > 0
)
GROUP BY symbol, forecast_year
HAVING count(*) >= 3
