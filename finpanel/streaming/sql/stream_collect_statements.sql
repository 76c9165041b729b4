-- uses: payload_entries
SELECT payload_id, symbol, kind, fetched_at, metric, fiscal_year, max(amount) AS amount
FROM payload_entries
GROUP BY ALL
