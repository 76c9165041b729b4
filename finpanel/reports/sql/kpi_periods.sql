-- The stored periods that have a symbol and a date, with their year and all KPIs.
-- uses: kpi_ratios, kpi_growth
SELECT *, year(fiscal_year)::INT AS year
FROM financial_history
JOIN kpi_ratios USING (id, symbol, fiscal_year)
JOIN kpi_growth USING (id, symbol, fiscal_year)
