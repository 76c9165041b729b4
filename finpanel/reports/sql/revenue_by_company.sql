-- uses: latest_periods
SELECT symbol, name, sector, year,
    round(sum(revenue)::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE AS revenue_b
FROM latest_periods
GROUP BY ALL
