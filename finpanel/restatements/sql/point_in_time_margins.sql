-- uses: dated_cells
WITH quarters AS (
    SELECT last_day(unnest(generate_series(DATE '2023-03-01', DATE '2026-03-01', INTERVAL 3 MONTH)))
        AS as_of
), known AS (
    SELECT symbol, as_of, fiscal_year,
        last(amount ORDER BY fetched_at, cell_id) FILTER (metric = 'Total Revenue') AS revenue,
        last(amount ORDER BY fetched_at, cell_id) FILTER (metric = 'Net Income') AS net_income
    FROM dated_cells JOIN quarters ON fetched_at::DATE <= as_of
    WHERE kind = 'income' AND amount IS NOT NULL
    GROUP BY ALL
)
SELECT *, net_income / nullif(revenue, 0) AS net_margin
FROM known
WHERE revenue IS NOT NULL AND net_income IS NOT NULL
QUALIFY fiscal_year = max(fiscal_year) OVER (PARTITION BY symbol, as_of)
