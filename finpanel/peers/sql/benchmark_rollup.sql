-- uses: company_periods
SELECT year,
    CASE grouping(sector, industry) WHEN 0 THEN 'industry' WHEN 1 THEN 'sector' ELSE 'market' END
        AS level,
    sector, industry, count(DISTINCT symbol) AS company_count,
    sum(revenue)::DECIMAL(38, 0) AS total_revenue, avg(net_margin) AS avg_net_margin,
    sum(net_income) FILTER (revenue IS NOT NULL)
        / nullif(sum(revenue) FILTER (net_income IS NOT NULL), 0) AS weighted_net_margin
FROM company_periods
GROUP BY year, ROLLUP (sector, industry)
