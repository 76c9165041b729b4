-- uses: latest_periods
SELECT sector, margin_count,
    round((total // margin_count) * 0.001, 2)::DOUBLE AS sector_margin_pct,
    round((sum(total) OVER () // sum(margin_count) OVER ())::BIGINT * 0.001, 2)::DOUBLE
        AS overall_margin_pct
FROM (
    SELECT sector, count(net_margin) AS margin_count, (sum(net_margin) * 100000)::BIGINT AS total
    FROM latest_periods
    GROUP BY sector
)
