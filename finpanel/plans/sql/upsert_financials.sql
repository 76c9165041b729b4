-- uses: merge_statements, stored_periods
WITH rounded AS (
    SELECT symbol, fiscal_year, measure,
        CASE WHEN amount = floor(amount) THEN amount ELSE round_even(amount * 1e4, 0) / 1e4 END AS v
    FROM (
        UNPIVOT merge_statements ON COLUMNS(* EXCLUDE (symbol, fiscal_year))
        INTO NAME measure VALUE amount
    )
    WHERE length(symbol) <= 10
), incoming AS (
    SELECT symbol, fiscal_year, measure, max(
        CASE WHEN measure = 'eps' THEN try_cast(v AS DECIMAL(12, 4))::DECIMAL(24, 4)
             WHEN v = floor(v) THEN try_cast(v AS BIGINT)::DECIMAL(24, 4) END
    ) AS fresh
    FROM rounded
    GROUP BY ALL
    HAVING fresh IS NOT NULL
), held AS (
    SELECT * FROM (
        SELECT symbol, fiscal_year, COLUMNS(* EXCLUDE (symbol, fiscal_year))::DECIMAL(24, 4)
        FROM stored_periods
    ) UNPIVOT INCLUDE NULLS (earlier FOR measure IN (COLUMNS(* EXCLUDE (symbol, fiscal_year))))
), merged AS (
    SELECT symbol, fiscal_year, measure, coalesce(fresh, earlier) AS amount,
        CASE WHEN count(held.symbol) OVER period = 0 THEN 'inserted'
             WHEN bool_or(amount IS DISTINCT FROM earlier) OVER period THEN 'updated'
             ELSE 'kept' END AS action
    FROM held FULL JOIN incoming USING (symbol, fiscal_year, measure)
    WINDOW period AS (PARTITION BY symbol, fiscal_year)
)
SELECT symbol, fiscal_year,
    COLUMNS(['revenue', 'net_income', 'operating_income', 'gross_profit'])::BIGINT,
    eps::DECIMAL(12, 4) AS eps,
    COLUMNS(* EXCLUDE (
        symbol, fiscal_year, revenue, net_income, operating_income, gross_profit, eps, action
    ))::BIGINT,
    action
FROM merged PIVOT (max(amount) FOR measure IN (
    revenue, net_income, operating_income, gross_profit, eps, ebitda, total_assets,
    total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
    operating_cashflow, free_cashflow, capex
))
