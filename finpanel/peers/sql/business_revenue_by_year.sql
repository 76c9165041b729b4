-- uses: company_periods, same_business_groups
SELECT year, count(DISTINCT group_symbol) AS business_count, count(DISTINCT symbol) AS company_count,
    round((sum(revenue) FILTER (stands))::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS total_revenue_b,
    round(coalesce(sum(revenue) FILTER (NOT stands), 0)::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE
        AS excluded_revenue_b
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year, group_symbol ORDER BY revenue IS NULL, fiscal_year DESC, id DESC
    ) = 1 AS stands
    FROM company_periods JOIN same_business_groups USING (symbol)
)
GROUP BY year
