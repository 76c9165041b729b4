-- uses: dated_cells
WITH marked AS (
    SELECT *, amount IS DISTINCT FROM lag(amount) OVER (
        PARTITION BY symbol, kind, metric, fiscal_year ORDER BY fetched_at, cell_id
    ) AS changed
    FROM dated_cells
    WHERE amount IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (
        PARTITION BY symbol, kind, metric, fiscal_year ORDER BY fetched_at, cell_id
    ) AS version
    FROM marked
)
SELECT symbol, kind, metric, fiscal_year, version, min(amount) AS amount,
    min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY symbol, kind, metric, fiscal_year ORDER BY version)
        AS valid_to,
    count(*) AS cell_count
FROM numbered
GROUP BY symbol, kind, metric, fiscal_year, version
