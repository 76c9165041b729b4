-- uses: collect_statements, collect_profiles, mapped_headers
SELECT dataset,
    count(DISTINCT (symbol, fiscal_year)) FILTER (symbol IS NOT NULL) AS row_count,
    count(DISTINCT symbol) AS company_count,
    (2 + count(DISTINCT metric))::INT AS column_count,
    count(amount) AS value_count
FROM (SELECT DISTINCT kind, dataset FROM mapped_headers) LEFT JOIN collect_statements USING (kind)
GROUP BY dataset
UNION ALL
SELECT 'company_info', count(*), count(DISTINCT symbol), 7,
    coalesce(sum(len(
        [v FOR v IN [name, sector, industry, country, market_cap::VARCHAR, currency] IF v != '']
    )), 0)::BIGINT
FROM collect_profiles
