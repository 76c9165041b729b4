-- uses: latest_periods
SELECT id, symbol, name, sector, year, revenue_b, net_margin_pct
FROM latest_periods
WHERE net_margin IS NOT NULL
