-- The rows of all three raw statements that have a sound key, with numbers parsed.
SELECT * FROM (
    SELECT dataset, symbol,
        try_cast(regexp_extract(fiscal_year, '^\d{4}-\d\d-\d\d') AS DATE) AS fiscal_year,
        nullif(nullif(try_cast(regexp_extract(
            COLUMNS(* EXCLUDE (dataset, symbol, fiscal_year)),
            '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
        ) AS DOUBLE), 'inf'), '-inf')
    FROM (
        SELECT 'income_statements' AS dataset, * FROM income_statements
        UNION ALL BY NAME SELECT 'balance_sheets' AS dataset, * FROM balance_sheets
        UNION ALL BY NAME SELECT 'cash_flows' AS dataset, * FROM cash_flows
    )
)
WHERE symbol != '' AND fiscal_year IS NOT NULL
