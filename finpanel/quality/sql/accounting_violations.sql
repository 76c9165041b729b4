WITH periods AS (
    SELECT id, symbol, fiscal_year, COLUMNS(* EXCLUDE (id, symbol, fiscal_year))::DOUBLE
    FROM financial_history
), suspects AS (
    SELECT id, 'balance_sheet_balances' AS rule, total_assets AS reported,
        total_liabilities + equity AS compared_with
    FROM periods
    UNION ALL SELECT id, 'free_cash_flow_adds_up', free_cashflow, operating_cashflow + capex
    FROM periods
    UNION ALL SELECT id, 'gross_profit_within_revenue', gross_profit, revenue
    FROM periods WHERE gross_profit > revenue
    UNION ALL SELECT id, 'cash_within_current_assets', cash, current_assets
    FROM periods WHERE cash > current_assets
    UNION ALL SELECT id, 'current_within_total_assets', current_assets, total_assets
    FROM periods WHERE current_assets > total_assets
    UNION ALL SELECT id, 'current_within_total_liabilities', current_liabilities, total_liabilities
    FROM periods WHERE current_liabilities > total_liabilities
)
SELECT id, symbol, fiscal_year, rule, reported, compared_with
FROM periods JOIN suspects USING (id)
WHERE abs(reported - compared_with) > 0.05 * greatest(abs(reported), abs(compared_with))
