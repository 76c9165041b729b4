-- uses: yearly_periods
WITH factors AS (
    SELECT symbol, year, net_income / revenue AS m, revenue / total_assets AS t,
        total_assets / equity AS e, net_income / equity AS roe
    FROM yearly_periods
    WHERE net_income IS NOT NULL AND revenue > 0 AND total_assets > 0 AND equity > 0
)
SELECT symbol, year, m AS net_margin, t AS asset_turnover, e AS equity_multiplier, roe,
    roe - roe0 AS roe_change,
    (m - m0) * (2 * t * e + t * e0 + t0 * e + 2 * t0 * e0) / 6 AS net_margin_effect,
    (t - t0) * (2 * m * e + m * e0 + m0 * e + 2 * m0 * e0) / 6 AS asset_turnover_effect,
    (e - e0) * (2 * m * t + m * t0 + m0 * t + 2 * m0 * t0) / 6 AS equity_multiplier_effect
FROM factors
LEFT JOIN (
    SELECT symbol, year + 1 AS year, m AS m0, t AS t0, e AS e0, roe AS roe0 FROM factors
) USING (symbol, year)
