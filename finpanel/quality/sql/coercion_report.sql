-- One extra row of nulls per table keeps the columns of an empty table in the report.
WITH contents AS (
    SELECT 'income_statements' AS dataset, column_name, content
    FROM (FROM income_statements UNION ALL BY NAME SELECT '' AS symbol)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (symbol, fiscal_year))))
    UNION ALL SELECT 'balance_sheets', column_name, content
    FROM (FROM balance_sheets UNION ALL BY NAME SELECT '' AS symbol)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (symbol, fiscal_year))))
    UNION ALL SELECT 'cash_flows', column_name, content
    FROM (FROM cash_flows UNION ALL BY NAME SELECT '' AS symbol)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(* EXCLUDE (symbol, fiscal_year))))
), sorted AS (
    SELECT *, count(*) OVER (PARTITION BY dataset, column_name, content) AS frequency, CASE
        WHEN coalesce(content, '') = '' THEN 'missing'
        WHEN isfinite(try_cast(
            regexp_extract(content, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$') AS DOUBLE
        )) THEN 'number'
        ELSE 'junk'
    END AS verdict
    FROM contents
)
SELECT dataset, column_name,
    count(*) FILTER (verdict = 'number') AS number_count,
    count(*) FILTER (verdict = 'missing') - 1 AS missing_count,
    count(*) FILTER (verdict = 'junk') AS junk_count,
    first(content ORDER BY frequency DESC, content) FILTER (verdict = 'junk') AS top_junk
FROM sorted
GROUP BY ALL
