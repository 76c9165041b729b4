-- Every period with a sector, graded against its sector and year, in units of 0.0001.
-- uses: company_periods
SELECT *,
    CASE WHEN leverage * peer_count > 2 * peer_sum THEN 'High Risk'
         WHEN 4 * leverage * peer_count > 5 * peer_sum THEN 'Elevated'
         ELSE 'Normal' END AS debt_flag
FROM (
    SELECT *, sum(leverage) OVER peers AS peer_sum, count(leverage) OVER peers AS peer_count
    FROM (SELECT *, (debt_to_equity * 10000)::HUGEINT AS leverage FROM company_periods)
    WHERE sector IS NOT NULL
    WINDOW peers AS (PARTITION BY sector, year)
)
