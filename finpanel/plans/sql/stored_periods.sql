-- The measures loaded last for each symbol and period end.
SELECT * EXCLUDE (id)
FROM financial_history
WHERE symbol IS NOT NULL AND fiscal_year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol, fiscal_year ORDER BY id DESC) = 1
