-- The provider's spelling of the metrics that are kept, and their measure names.
SELECT * FROM (VALUES
    ('income', 'income_statements', 'Total Revenue', 'revenue'),
    ('income', 'income_statements', 'Net Income', 'net_income'),
    ('income', 'income_statements', 'Operating Income', 'operating_income'),
    ('income', 'income_statements', 'Gross Profit', 'gross_profit'),
    ('income', 'income_statements', 'Basic EPS', 'eps'),
    ('income', 'income_statements', 'EBITDA', 'ebitda'),
    ('balance', 'balance_sheets', 'Total Assets', 'total_assets'),
    ('balance', 'balance_sheets', 'Total Liabilities Net Minority Interest', 'total_liabilities'),
    ('balance', 'balance_sheets', 'Stockholders Equity', 'equity'),
    ('balance', 'balance_sheets', 'Current Assets', 'current_assets'),
    ('balance', 'balance_sheets', 'Current Liabilities', 'current_liabilities'),
    ('balance', 'balance_sheets', 'Long Term Debt', 'long_term_debt'),
    ('balance', 'balance_sheets', 'Cash And Cash Equivalents', 'cash'),
    ('cashflow', 'cash_flows', 'Operating Cash Flow', 'operating_cashflow'),
    ('cashflow', 'cash_flows', 'Free Cash Flow', 'free_cashflow'),
    ('cashflow', 'cash_flows', 'Capital Expenditure', 'capex')
) AS mapping(kind, dataset, header, measure)
