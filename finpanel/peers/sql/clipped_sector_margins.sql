-- Every pass carries over the values within three deviations, while some value lies outside.
-- uses: company_periods
WITH RECURSIVE remaining AS (
    SELECT sector, year, (net_margin * 10000)::HUGEINT AS units, 0 AS pass
    FROM company_periods
    WHERE net_margin IS NOT NULL
    UNION ALL
    SELECT sector, year, units, pass + 1
    FROM (
        SELECT *, (n * units - total) * (n * units - total) * (n - 1)
            <= 9 * n * (n * squares - total * total) AS stays
        FROM (
            SELECT *, count(*) OVER peers AS n, sum(units) OVER peers AS total,
                sum(units * units) OVER peers AS squares
            FROM remaining
            WINDOW peers AS (PARTITION BY sector, year)
        )
    )
    QUALIFY stays AND NOT bool_and(stays) OVER (PARTITION BY sector, year)
)
SELECT sector, year, max(n) AS value_count, min(n) AS kept_count, max(pass) AS rounds,
    arg_max(mean, pass) AS clipped_mean
FROM (
    SELECT sector, year, pass, count(*) AS n, avg(units) / 1e4 AS mean FROM remaining GROUP BY ALL
)
GROUP BY ALL
