-- uses: dated_cells
SELECT symbol, kind, metric, fiscal_year, amount, fetched_at, cell_id
FROM dated_cells
QUALIFY row_number() OVER (
    PARTITION BY symbol, kind, metric, fiscal_year ORDER BY fetched_at DESC, cell_id DESC
) = 1
