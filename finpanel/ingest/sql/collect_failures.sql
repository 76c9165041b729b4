-- uses: checked_payloads
SELECT symbol, kind,
    CASE WHEN payload_id IS NULL THEN 'missing' ELSE problem END AS reason,
    payload_id, coalesce(attempts, 0) AS attempts
FROM (SELECT symbol, unnest(['income', 'balance', 'cashflow', 'info']) AS kind FROM universe)
LEFT JOIN (SELECT * FROM checked_payloads WHERE is_newest) USING (symbol, kind)
WHERE reason IS NOT NULL
