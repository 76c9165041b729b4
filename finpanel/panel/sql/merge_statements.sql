-- uses: keyed_statements
SELECT symbol, fiscal_year,
    i.total_revenue AS revenue, i.net_income, i.operating_income, i.gross_profit,
    i.basic_eps AS eps, i.ebitda,
    b.total_assets, b.total_liabilities_net_minority_interest AS total_liabilities,
    b.stockholders_equity AS equity, b.current_assets, b.current_liabilities, b.long_term_debt,
    b.cash_and_cash_equivalents AS cash,
    c.operating_cash_flow AS operating_cashflow, c.free_cash_flow AS free_cashflow,
    c.capital_expenditure AS capex
FROM (SELECT * FROM keyed_statements WHERE dataset = 'income_statements') AS i
FULL JOIN (SELECT * FROM keyed_statements WHERE dataset = 'balance_sheets') AS b
    USING (symbol, fiscal_year)
FULL JOIN (SELECT * FROM keyed_statements WHERE dataset = 'cash_flows') AS c
    USING (symbol, fiscal_year)
