-- uses: yearly_periods
SELECT symbol, min(year) AS first_year, max(year) AS last_year,
    arg_min(revenue, year) AS first_revenue, arg_max(revenue, year) AS last_revenue,
    (last_revenue / first_revenue) ** (1 / nullif(last_year - first_year, 0)) - 1 AS cagr
FROM (SELECT * FROM yearly_periods QUALIFY year >= max(year) OVER (PARTITION BY symbol) - 3)
WHERE revenue > 0
GROUP BY symbol
HAVING count(*) > 1
