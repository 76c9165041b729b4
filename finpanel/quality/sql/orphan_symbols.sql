-- uses: raw_keys
SELECT dataset, symbol, count(*) AS row_count FROM (
    SELECT dataset, symbol FROM raw_keys ANTI JOIN company_info USING (symbol)
    UNION ALL
    SELECT 'financial_history', symbol
    FROM financial_history ANTI JOIN company_master USING (symbol)
)
WHERE symbol IS NOT NULL
GROUP BY ALL
