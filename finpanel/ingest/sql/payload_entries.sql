-- The dated entries of every usable statement payload.
-- uses: checked_payloads
SELECT payload_id, symbol, kind, fetched_at, is_newest, metrics.key AS metric,
    try_cast(regexp_extract(entries.key, '^\d{4}-\d\d-\d\d') AS DATE) AS fiscal_year,
    nullif(nullif(try_cast(
        regexp_extract(entries.value ->> '$', '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$')
    AS DOUBLE), 'inf'), '-inf') AS amount
FROM (SELECT * FROM checked_payloads WHERE problem IS NULL) AS usable,
    json_each(usable.body) AS metrics,
    json_each(metrics.value) AS entries
WHERE kind IN ('income', 'balance', 'cashflow') AND fiscal_year IS NOT NULL
