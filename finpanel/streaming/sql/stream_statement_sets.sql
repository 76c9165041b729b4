-- uses: checked_payloads
SELECT symbol, fetch_day,
    max(newest) FILTER (kind = 'income') AS income_id,
    max(newest) FILTER (kind = 'balance') AS balance_id,
    max(newest) FILTER (kind = 'cashflow') AS cashflow_id,
    max(first_landed) AS complete_at
FROM (
    SELECT symbol, fetched_at::DATE AS fetch_day, kind, min(landed_at) AS first_landed,
        last(payload_id ORDER BY fetched_at, payload_id) AS newest
    FROM checked_payloads
    WHERE problem IS NULL AND kind IN ('income', 'balance', 'cashflow')
    GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 3
