-- The symbol and readable period end of every row of the four raw datasets.
SELECT dataset, symbol,
    try_cast(regexp_extract(fiscal_year, '^\d{4}-\d\d-\d\d') AS DATE) AS fiscal_year
FROM (
    SELECT 'income_statements' AS dataset, symbol, fiscal_year FROM income_statements
    UNION ALL SELECT 'balance_sheets', symbol, fiscal_year FROM balance_sheets
    UNION ALL SELECT 'cash_flows', symbol, fiscal_year FROM cash_flows
    UNION ALL SELECT 'company_info', symbol, NULL FROM company_info
)
