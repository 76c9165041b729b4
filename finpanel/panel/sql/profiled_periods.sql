-- The merged statements with their profiles, and how many values each row lacks.
-- uses: merge_statements
SELECT *,
    (16 - list_count([
        revenue, net_income, operating_income, gross_profit, eps, ebitda, total_assets,
        total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
        operating_cashflow, free_cashflow, capex
    ]))::INT AS null_measures,
    (6 - list_count([name, sector, industry, country, market_cap::VARCHAR, currency]))::INT
        AS null_attributes
FROM merge_statements
LEFT JOIN (
    SELECT symbol, nullif(COLUMNS(['name', 'sector', 'industry', 'country']), ''),
        market_cap::DOUBLE AS market_cap, nullif(currency, '') AS currency
    FROM company_info
) USING (symbol)
