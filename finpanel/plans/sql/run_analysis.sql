-- uses: latest_snapshot, sector_profitability_rank, revenue_trend, health_score
-- uses: sector_benchmarks, top_margin_by_year, debt_risk
SELECT 'latest_snapshot' AS report, count(*) AS row_count, min(year) AS first_year,
    max(year) AS last_year, fsum(revenue_b) AS control_total
FROM latest_snapshot
UNION ALL SELECT 'sector_profitability_rank', count(*), min(year), max(year), fsum(sector_rank)
FROM sector_profitability_rank
UNION ALL SELECT 'revenue_trend', count(*), min(year), max(year), fsum(cumulative_revenue_b)
FROM revenue_trend
UNION ALL SELECT 'health_score', count(*), min(year), max(year), fsum(h.health_score)
FROM health_score AS h
UNION ALL SELECT 'sector_benchmarks', count(*), min(year), max(year), fsum(company_count)
FROM sector_benchmarks
UNION ALL SELECT 'top_margin_by_year', count(*), min(year), max(year), fsum(net_margin_pct)
FROM top_margin_by_year
UNION ALL SELECT 'debt_risk', count(*), min(year), max(year), fsum(ratio_vs_sector)
FROM debt_risk
