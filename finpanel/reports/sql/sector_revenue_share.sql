-- uses: latest_periods
SELECT sector, round(total::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS revenue_b,
    round((total * 100000 // nullif(sum(total) OVER (), 0))::DECIMAL(28, 0) * 0.001, 2)::DOUBLE
        AS share_pct
FROM (SELECT sector, sum(revenue) AS total FROM latest_periods GROUP BY sector)
