-- uses: payload_entries, mapped_headers
SELECT e.kind, metric, measure, count(*) AS entry_count, count(amount) AS number_count,
    count(DISTINCT symbol) AS company_count,
    min(fiscal_year) AS first_period, max(fiscal_year) AS last_period
FROM payload_entries AS e
LEFT JOIN mapped_headers AS m ON m.kind = e.kind AND m.header = e.metric
GROUP BY ALL
