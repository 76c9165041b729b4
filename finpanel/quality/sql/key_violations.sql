-- uses: raw_keys
SELECT dataset, symbol, fiscal_year,
    CASE WHEN symbol IS NULL OR (fiscal_year IS NULL AND dataset != 'company_info') THEN 'missing'
         WHEN count(*) > 1 THEN 'repeated' END AS problem,
    count(*) AS row_count
FROM (
    SELECT dataset, nullif(symbol, '') AS symbol, fiscal_year FROM raw_keys
    UNION ALL SELECT 'financial_history', nullif(symbol, ''), fiscal_year FROM financial_history
)
GROUP BY dataset, symbol, fiscal_year
HAVING problem IS NOT NULL
