-- uses: payload_entries
SELECT symbol, kind, fiscal_year, metric, max(amount) AS amount
FROM payload_entries
WHERE is_newest AND symbol IN (SELECT symbol FROM universe)
GROUP BY ALL
