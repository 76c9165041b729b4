-- uses: company_periods
SELECT year, count(DISTINCT symbol) AS company_count,
    round(sum(revenue)::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS total_revenue_b
FROM company_periods
GROUP BY year
