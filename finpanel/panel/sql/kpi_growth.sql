SELECT id, symbol, fiscal_year,
    try_cast(round_even(COLUMNS('_growth$') * 1e4, 0) / 1e4 AS DECIMAL(8, 4))
FROM (
    SELECT id, symbol, fiscal_year,
        revenue / nullif(lag(revenue) OVER company, 0) - 1 AS revenue_growth,
        net_income / nullif(lag(net_income) OVER company, 0) - 1 AS net_income_growth,
        eps / nullif(lag(eps) OVER company, 0) - 1 AS eps_growth
    FROM (
        SELECT id, symbol, fiscal_year,
            last_value(COLUMNS(['revenue', 'net_income', 'eps'])::DOUBLE IGNORE NULLS)
                OVER (PARTITION BY symbol ORDER BY fiscal_year, id)
        FROM financial_history
        WHERE symbol IS NOT NULL AND fiscal_year IS NOT NULL
    )
    WINDOW company AS (PARTITION BY symbol ORDER BY fiscal_year, id)
)
