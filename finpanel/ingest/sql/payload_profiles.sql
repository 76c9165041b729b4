-- The attributes in every well-formed profile payload; only an absent member takes a default.
-- uses: checked_payloads
SELECT payload_id, symbol, fetched_at, is_newest,
    CASE WHEN NOT json_exists(body, '$.sector') THEN 'Unknown'
         WHEN json_type(body, '$.sector') = 'VARCHAR' THEN body ->> '$.sector' END AS sector,
    CASE WHEN NOT json_exists(body, '$.industry') THEN 'Unknown'
         WHEN json_type(body, '$.industry') = 'VARCHAR' THEN body ->> '$.industry' END AS industry,
    CASE WHEN NOT json_exists(body, '$.country') THEN 'Unknown'
         WHEN json_type(body, '$.country') = 'VARCHAR' THEN body ->> '$.country' END AS country,
    CASE WHEN cap = floor(cap) THEN try_cast(cap AS BIGINT) END AS market_cap,
    CASE WHEN NOT json_exists(body, '$.financialCurrency') THEN 'USD'
         WHEN json_type(body, '$.financialCurrency') = 'VARCHAR' THEN body ->> '$.financialCurrency'
    END AS currency
FROM (
    SELECT *, try_cast(body ->> '$.marketCap' AS DECIMAL(38, 12)) AS cap
    FROM checked_payloads
    WHERE kind = 'info' AND problem IS NULL
)
