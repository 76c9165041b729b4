-- uses: kpi_periods
WITH complete AS (
    SELECT * FROM (
        SELECT id, net_margin, current_ratio, revenue_growth, roe, fcf_margin FROM kpi_periods
    )
    WHERE COLUMNS(*) IS NOT NULL
), ranks AS (
    SELECT id, kpi, avg(place) OVER (PARTITION BY kpi, amount) AS mean_rank
    FROM (
        SELECT *, row_number() OVER (PARTITION BY kpi ORDER BY amount) AS place
        FROM (UNPIVOT complete ON COLUMNS(* EXCLUDE (id)) INTO NAME kpi VALUE amount)
    )
), kpis AS (
    SELECT unnest(['net_margin', 'current_ratio', 'revenue_growth', 'roe', 'fcf_margin']) AS kpi
)
SELECT one.kpi AS kpi_a, other.kpi AS kpi_b, count(a.id) AS row_count,
    nullif(corr(a.mean_rank, b.mean_rank), 'nan') AS correlation
FROM kpis AS one
JOIN kpis AS other ON one.kpi < other.kpi
LEFT JOIN (ranks AS a JOIN ranks AS b ON a.id = b.id) ON a.kpi = one.kpi AND b.kpi = other.kpi
GROUP BY ALL
