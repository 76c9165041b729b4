-- uses: company_periods
SELECT sector, year, kpi, count(*) AS value_count,
    quantile_cont(amount::DOUBLE, 0.25)::DECIMAL(10, 6) AS p25,
    quantile_cont(amount::DOUBLE, 0.5)::DECIMAL(10, 6) AS median,
    quantile_cont(amount::DOUBLE, 0.75)::DECIMAL(10, 6) AS p75
FROM (
    UNPIVOT company_periods ON net_margin, roe, current_ratio, debt_to_equity, revenue_growth
    INTO NAME kpi VALUE amount
)
GROUP BY ALL
