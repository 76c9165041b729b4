-- uses: checked_payloads
SELECT fetched_at::DATE AS fetch_day, kind, count(*) AS payload_count,
    count(*) FILTER (body IS NULL) AS failed_count,
    count(*) FILTER (landed_at > fetched_at + INTERVAL 3600 SECOND) AS late_count,
    failed_count / payload_count AS failure_share
FROM checked_payloads
GROUP BY fetch_day, kind
