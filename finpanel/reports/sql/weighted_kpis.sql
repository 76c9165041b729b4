-- Each period's five health-score KPIs in long form, with their weights.
-- uses: kpi_periods
SELECT id, symbol, fiscal_year, year,
    unnest([net_margin, current_ratio, revenue_growth, roe, fcf_margin]) AS kpi_value,
    unnest([0.30, 0.20, 0.25, 0.15, 0.10]) AS weight
FROM kpi_periods
