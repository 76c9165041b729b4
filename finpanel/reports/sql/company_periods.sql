-- The periods that have a company. The percentages and billions are as reports show them.
-- uses: kpi_periods
SELECT *,
    round(revenue::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS revenue_b,
    (net_margin * 100)::DOUBLE AS net_margin_pct,
    (revenue_growth * 100)::DOUBLE AS revenue_growth_pct
FROM kpi_periods JOIN company_master USING (symbol)
