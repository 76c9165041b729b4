-- uses: company_periods
WITH totals AS (
    SELECT symbol, year, sum(revenue) AS amount
    FROM company_periods
    WHERE revenue IS NOT NULL
    GROUP BY ALL
), bridge AS (
    SELECT year, sum(earlier) AS opening, sum(amount - earlier) AS continuing_change,
        sum(amount) FILTER (earlier IS NULL) AS joined,
        -sum(earlier) FILTER (amount IS NULL) AS departed, sum(amount) AS closing,
        continuing_change / nullif(sum(earlier) FILTER (amount IS NOT NULL), 0)
            AS like_for_like_growth,
        count(amount) AS company_count
    FROM totals
    FULL JOIN (SELECT symbol, year + 1 AS year, amount AS earlier FROM totals) USING (symbol, year)
    GROUP BY year
)
SELECT year,
    coalesce(COLUMNS(* EXCLUDE (year, like_for_like_growth, company_count)), 0)::DECIMAL(38, 0),
    like_for_like_growth, company_count
FROM bridge
WHERE year <= (SELECT max(year) FROM totals)
