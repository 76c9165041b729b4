-- Each payload once: its JSON object if it is one, what makes it unusable, and if it is the newest.
SELECT *,
    CASE WHEN payload IS NULL THEN 'failed'
         WHEN body IS NULL THEN 'malformed'
         WHEN kind = 'info' THEN NULL
         WHEN len([t FOR t IN json_type(body, '$.*') IF t != 'OBJECT']) > 0 THEN 'malformed'
         WHEN len(json_type(body, '$.*.*')) = 0 THEN 'empty'
    END AS problem,
    row_number() OVER (PARTITION BY symbol, kind ORDER BY fetched_at DESC, payload_id DESC) = 1
        AS is_newest,
    count(*) OVER (PARTITION BY symbol, kind) AS attempts
FROM (
    SELECT DISTINCT *,
        CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS body
    FROM payloads
)
