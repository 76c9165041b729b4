-- uses: flagged_periods
SELECT id, symbol, name, sector, year, round(debt_to_equity, 2)::DOUBLE AS debt_to_equity,
    round((peer_sum // peer_count)::DECIMAL(28, 0) * 0.0001, 2)::DOUBLE AS sector_avg_dte,
    round((leverage * peer_count * 1000 // nullif(peer_sum, 0))::DECIMAL(28, 0) * 0.001, 2)::DOUBLE
        AS ratio_vs_sector,
    debt_flag
FROM flagged_periods
QUALIFY year = max(year) OVER (PARTITION BY symbol)
