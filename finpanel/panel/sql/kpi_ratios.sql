SELECT id, symbol, fiscal_year,
    try_cast(round_even(COLUMNS(* EXCLUDE (id, symbol, fiscal_year)) * 1e4, 0) / 1e4
        AS DECIMAL(8, 4))
FROM (
    SELECT id, symbol, fiscal_year,
        gross_profit / nullif(revenue, 0) AS gross_margin,
        operating_income / nullif(revenue, 0) AS operating_margin,
        net_income / nullif(revenue, 0) AS net_margin,
        ebitda / nullif(revenue, 0) AS ebitda_margin,
        net_income / nullif(equity, 0) AS roe,
        net_income / nullif(total_assets, 0) AS roa,
        current_assets / nullif(current_liabilities, 0) AS current_ratio,
        cash / nullif(current_liabilities, 0) AS cash_ratio,
        long_term_debt / nullif(equity, 0) AS debt_to_equity,
        total_liabilities / nullif(total_assets, 0) AS debt_to_assets,
        free_cashflow / nullif(revenue, 0) AS fcf_margin,
        operating_cashflow / nullif(net_income, 0) AS cash_conversion
    FROM financial_history
)
