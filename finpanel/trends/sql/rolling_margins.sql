-- uses: yearly_periods
SELECT this.symbol, this.year, count(near.year)::INT AS year_count,
    sum(near.net_income) / nullif(sum(near.revenue), 0) AS rolling_net_margin
FROM yearly_periods AS this
LEFT JOIN (SELECT * FROM yearly_periods WHERE revenue IS NOT NULL AND net_income IS NOT NULL)
    AS near ON near.symbol = this.symbol AND near.year BETWEEN this.year - 2 AND this.year
GROUP BY ALL
