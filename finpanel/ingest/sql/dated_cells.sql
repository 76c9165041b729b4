-- Each cell with a readable date once; an amount that is no finite number is null.
SELECT * FROM (
    SELECT DISTINCT * REPLACE (
        try_cast(regexp_extract(fiscal_year, '^\d{4}-\d\d-\d\d') AS DATE) AS fiscal_year,
        nullif(nullif(try_cast(
            regexp_extract(amount, '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
        AS DOUBLE), 'inf'), '-inf') AS amount
    )
    FROM statement_cells
)
WHERE fiscal_year IS NOT NULL
