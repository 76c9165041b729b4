-- uses: health_score_history, yearly_periods
SELECT scored.year, score_quartile, count(*) AS company_count, count(outcome.id) AS outcome_count,
    avg((net_income < 0)::INT) AS loss_rate,
    median(net_margin::DOUBLE) AS median_net_margin,
    median(revenue_growth::DOUBLE) AS median_revenue_growth
FROM (
    SELECT *, (ntile(4) OVER (PARTITION BY year ORDER BY health_score, symbol))::INT AS score_quartile
    FROM health_score_history
) AS scored
LEFT JOIN yearly_periods AS outcome
    ON outcome.symbol = scored.symbol AND outcome.year = scored.year + 1
GROUP BY ALL
