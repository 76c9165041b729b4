-- uses: dated_cells
SELECT symbol, kind, metric, fiscal_year,
    first(amount ORDER BY fetched_at, cell_id) AS first_amount,
    last(amount ORDER BY fetched_at, cell_id) AS latest_amount,
    max(fetched_at) AS latest_at
FROM dated_cells
WHERE amount IS NOT NULL AND metric IN ('Total Revenue', 'Net Income', 'Stockholders Equity')
GROUP BY ALL
HAVING 100 * abs(latest_amount - first_amount) > abs(first_amount)
