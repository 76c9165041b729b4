-- uses: raw_keys, clean_panel
SELECT widths.dataset, count(found.dataset) AS row_count, column_count,
    count(DISTINCT nullif(symbol, '')) AS company_count,
    list_sort(list_distinct(list(year(fiscal_year)::INT))) AS years
FROM (VALUES
    ('income_statements', 11), ('balance_sheets', 10), ('cash_flows', 6), ('company_info', 7),
    ('clean_panel', 40)
) AS widths(dataset, column_count)
LEFT JOIN (
    SELECT * FROM raw_keys UNION ALL SELECT 'clean_panel', symbol, fiscal_year FROM clean_panel
) AS found ON found.dataset = widths.dataset
GROUP BY widths.dataset, column_count
