-- uses: dated_cells, mapped_headers
SELECT * FROM (
    SELECT symbol, fiscal_year, measure, amount
    FROM dated_cells AS c JOIN mapped_headers AS m ON m.kind = c.kind AND m.header = c.metric
    QUALIFY row_number() OVER (
        PARTITION BY symbol, fiscal_year, measure ORDER BY fetched_at DESC, cell_id DESC
    ) = 1
) PIVOT (max(amount) FOR measure IN (
    revenue, net_income, operating_income, gross_profit, eps, ebitda, total_assets,
    total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
    operating_cashflow, free_cashflow, capex
))
