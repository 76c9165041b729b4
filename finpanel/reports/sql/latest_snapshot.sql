-- uses: latest_periods
SELECT id, symbol, name, sector, year, revenue_b, net_margin_pct, (roe * 100)::DOUBLE AS roe_pct,
    round(COLUMNS(['current_ratio', 'debt_to_equity']), 2)::DOUBLE, revenue_growth_pct
FROM latest_periods
