-- uses: executive_summary, revenue_by_company, sector_revenue_share, revenue_by_year
-- uses: latest_snapshot, margin_comparison, sector_margin_vs_overall, revenue_vs_margin
-- uses: sector_growth_trend, leverage_bands, health_score, liquidity_vs_leverage, risk_summary
SELECT 'executive_summary' AS dataset, 1 AS page, count(*) AS row_count FROM executive_summary
UNION ALL SELECT 'revenue_by_company', 1, count(*) FROM revenue_by_company
UNION ALL SELECT 'sector_revenue_share', 1, count(*) FROM sector_revenue_share
UNION ALL SELECT 'revenue_by_year', 1, count(*) FROM revenue_by_year
UNION ALL SELECT 'latest_snapshot', 1, count(*) FROM latest_snapshot
UNION ALL SELECT 'margin_comparison', 2, count(*) FROM margin_comparison
UNION ALL SELECT 'sector_margin_vs_overall', 2, count(*) FROM sector_margin_vs_overall
UNION ALL SELECT 'revenue_vs_margin', 2, count(*) FROM revenue_vs_margin
UNION ALL SELECT 'sector_growth_trend', 2, count(*) FROM sector_growth_trend
UNION ALL SELECT 'leverage_bands', 3, count(*) FROM leverage_bands
UNION ALL SELECT 'health_score', 3, count(*) FROM health_score
UNION ALL SELECT 'liquidity_vs_leverage', 3, count(*) FROM liquidity_vs_leverage
UNION ALL SELECT 'risk_summary', 3, count(*) FROM risk_summary
