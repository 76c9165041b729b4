-- uses: clean_panel
WITH numbered AS (
    SELECT row_number() OVER () AS place, * FROM clean_panel WHERE length(symbol) <= 10
), amounts AS (
    SELECT CASE WHEN COLUMNS(*) = floor(COLUMNS(*)) THEN try_cast(COLUMNS(*) AS BIGINT) END
    FROM (
        SELECT place, revenue, net_income, operating_income, gross_profit, ebitda, total_assets,
            total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
            operating_cashflow, free_cashflow, capex
        FROM numbered
    )
), others AS (
    SELECT place, symbol, fiscal_year, try_cast(eps AS DECIMAL(12, 4)) AS eps,
        try_cast(COLUMNS('_margin$|^ro[ea]$|_ratio$|^debt_to_|_conversion$|_growth$')
            AS DECIMAL(8, 4))
    FROM numbered
), facts AS (
    SELECT symbol, fiscal_year, year(fiscal_year)::SMALLINT AS fiscal_year_int,
        revenue, net_income, operating_income, gross_profit, eps, ebitda, total_assets,
        total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
        operating_cashflow, free_cashflow, capex,
        others.* EXCLUDE (place, symbol, fiscal_year, eps)
    FROM amounts JOIN others USING (place)
)
SELECT row_number() OVER (ORDER BY facts) AS id, * FROM facts
