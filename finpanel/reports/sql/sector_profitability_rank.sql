-- uses: latest_periods
SELECT id, symbol, sector, name, year, net_margin_pct,
    rank() OVER (peers ORDER BY -net_margin) AS sector_rank,
    round(((sum(net_margin) OVER peers * 100000)::BIGINT
        // nullif(count(net_margin) OVER peers, 0)) * 0.001, 2)::DOUBLE AS sector_avg_margin_pct
FROM latest_periods
WINDOW peers AS (PARTITION BY sector)
