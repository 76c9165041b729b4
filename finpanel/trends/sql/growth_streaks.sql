-- uses: yearly_periods
WITH rises AS (
    SELECT this.symbol, this.year,
        this.year - row_number() OVER (PARTITION BY this.symbol ORDER BY this.year) AS run
    FROM yearly_periods AS this
    JOIN yearly_periods AS earlier ON earlier.symbol = this.symbol AND earlier.year = this.year - 1
    WHERE this.revenue > earlier.revenue
), streaks AS (
    SELECT symbol, count(*)::INT AS years, max(year) AS end_year FROM rises GROUP BY symbol, run
)
SELECT symbol, coalesce(max(years), 0) AS longest_streak,
    last(end_year ORDER BY years, end_year) AS streak_end_year,
    coalesce(max(years) FILTER (end_year = latest_year), 0) AS current_streak
FROM (SELECT symbol, max(year) AS latest_year FROM yearly_periods GROUP BY symbol)
LEFT JOIN streaks USING (symbol)
GROUP BY symbol
