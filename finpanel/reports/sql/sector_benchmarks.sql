-- Means are cut after three places by integer division, so that rounding to two is exact.
-- uses: company_periods
SELECT sector, year, company_count, round(COLUMNS('^avg_')::DECIMAL(28, 0) * 0.001, 2)::DOUBLE
FROM (
    SELECT sector, year, count(DISTINCT symbol) AS company_count,
        sum(revenue) // (count(revenue) * 1000000) AS avg_revenue_b,
        (sum(net_margin) * 100000)::HUGEINT // count(net_margin) AS avg_net_margin_pct,
        (sum(roe) * 100000)::HUGEINT // count(roe) AS avg_roe_pct,
        (sum(current_ratio) * 10000)::HUGEINT // (count(current_ratio) * 10) AS avg_current_ratio,
        (sum(debt_to_equity) * 10000)::HUGEINT // (count(debt_to_equity) * 10)
            AS avg_debt_to_equity,
        (sum(revenue_growth) * 100000)::HUGEINT // count(revenue_growth) AS avg_revenue_growth_pct
    FROM company_periods
    GROUP BY ALL
)
