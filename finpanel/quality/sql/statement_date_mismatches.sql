-- uses: keyed_statements
SELECT * FROM (
    SELECT symbol, income.fiscal_year, other.dataset, other.fiscal_year AS other_date,
        (other.fiscal_year - income.fiscal_year)::INT AS days_apart
    FROM keyed_statements AS income JOIN keyed_statements AS other USING (symbol)
    WHERE income.dataset = 'income_statements' AND other.dataset != 'income_statements'
    QUALIFY row_number() OVER (
        PARTITION BY symbol, income.fiscal_year, other.dataset ORDER BY abs(days_apart), days_apart
    ) = 1
)
WHERE abs(days_apart) BETWEEN 1 AND 7
