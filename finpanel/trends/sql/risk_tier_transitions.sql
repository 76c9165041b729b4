-- uses: flagged_periods, yearly_periods
WITH tiers AS (SELECT * FROM flagged_periods SEMI JOIN yearly_periods USING (id))
SELECT this.sector, earlier.debt_flag AS from_flag, this.debt_flag AS to_flag,
    count(*) AS move_count,
    count(*) / sum(count(*)) OVER (PARTITION BY this.sector, earlier.debt_flag) AS share
FROM tiers AS this
JOIN tiers AS earlier ON earlier.symbol = this.symbol AND earlier.year = this.year - 1
GROUP BY this.sector, earlier.debt_flag, this.debt_flag
