-- uses: dated_cells
SELECT sector, year(fiscal_year)::INT AS year, count(DISTINCT symbol) AS company_count,
    fsum(revenue) AS total_revenue
FROM (
    SELECT symbol, fiscal_year, last(amount ORDER BY fetched_at, cell_id) AS revenue
    FROM dated_cells
    WHERE amount IS NOT NULL AND kind = 'income' AND metric = 'Total Revenue'
    GROUP BY ALL
)
JOIN company_master USING (symbol)
GROUP BY ALL
