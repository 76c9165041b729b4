-- uses: latest_periods, weighted_kpis
WITH points AS (
    SELECT id, 25 * weight * ntile(4) OVER (
        PARTITION BY weight ORDER BY kpi_value, symbol, fiscal_year, id
    ) AS earned
    FROM weighted_kpis SEMI JOIN latest_periods USING (id)
)
SELECT id, symbol, name, sector, year, net_margin_pct,
    round(current_ratio, 2)::DOUBLE AS current_ratio, revenue_growth_pct, health_score
FROM latest_periods
JOIN (SELECT id, round(sum(earned), 1)::DOUBLE AS health_score FROM points GROUP BY id) USING (id)
