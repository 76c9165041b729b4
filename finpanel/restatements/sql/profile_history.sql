-- uses: payload_profiles
SELECT symbol, row_number() OVER versions AS version, sector, industry, country, currency,
    fetched_at AS valid_from, lead(fetched_at) OVER versions AS valid_to
FROM (
    SELECT * FROM payload_profiles
    QUALIFY [sector, industry, country, currency] IS DISTINCT FROM
        lag([sector, industry, country, currency])
            OVER (PARTITION BY symbol ORDER BY fetched_at, payload_id)
)
WINDOW versions AS (PARTITION BY symbol ORDER BY fetched_at, payload_id)
