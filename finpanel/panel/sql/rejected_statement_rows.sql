SELECT dataset, symbol, fiscal_year,
    CASE WHEN coalesce(symbol, '') = '' THEN 'no_symbol'
         WHEN try_cast(regexp_extract(fiscal_year, '^\d{4}-\d\d-\d\d') AS DATE) IS NULL
         THEN 'unreadable_date' END AS reason
FROM (
    SELECT 'income_statements' AS dataset, symbol, fiscal_year FROM income_statements
    UNION ALL SELECT 'balance_sheets', symbol, fiscal_year FROM balance_sheets
    UNION ALL SELECT 'cash_flows', symbol, fiscal_year FROM cash_flows
)
WHERE reason IS NOT NULL
