-- uses: latest_periods, debt_risk
SELECT round(sum(revenue)::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS total_revenue_b,
    round(((sum(net_margin) * 100000)::BIGINT // count(net_margin)) * 0.001, 2)::DOUBLE
        AS avg_net_margin_pct,
    round(((sum(roe) * 100000)::BIGINT // count(roe)) * 0.001, 2)::DOUBLE AS avg_roe_pct,
    (SELECT count(*) FROM debt_risk WHERE debt_flag = 'High Risk') AS high_risk_count
FROM latest_periods
