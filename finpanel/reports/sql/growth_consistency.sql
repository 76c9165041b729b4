-- uses: company_periods
SELECT sector, count(revenue_growth) AS growth_count, avg(revenue_growth) AS mean_growth,
    stddev_samp(revenue_growth) AS growth_spread
FROM company_periods
GROUP BY sector
