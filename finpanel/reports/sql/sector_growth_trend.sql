-- uses: company_periods
SELECT sector, year, count(revenue_growth) AS growth_count,
    round(((sum(revenue_growth) * 100000)::BIGINT // growth_count) * 0.001, 2)::DOUBLE
        AS avg_revenue_growth_pct
FROM company_periods
GROUP BY sector, year
