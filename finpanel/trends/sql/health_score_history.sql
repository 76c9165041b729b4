-- uses: yearly_periods, weighted_kpis
WITH points AS (
    SELECT symbol, year, 25 * weight * ntile(4) OVER (
        PARTITION BY year, weight ORDER BY kpi_value NULLS FIRST, symbol
    ) AS earned
    FROM weighted_kpis SEMI JOIN yearly_periods USING (id) SEMI JOIN company_master USING (symbol)
), scores AS (
    SELECT symbol, year, round(sum(earned), 1) AS score FROM points GROUP BY ALL
)
SELECT this.symbol, this.year, this.score::DOUBLE AS health_score,
    (this.score - earlier.score)::DOUBLE AS score_change
FROM scores AS this
LEFT JOIN scores AS earlier ON earlier.symbol = this.symbol AND earlier.year = this.year - 1
