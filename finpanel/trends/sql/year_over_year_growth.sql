-- uses: yearly_periods
SELECT this.symbol, this.year,
    this.revenue / nullif(earlier.revenue, 0) - 1 AS revenue_growth,
    this.net_income / nullif(earlier.net_income, 0) - 1 AS net_income_growth,
    this.eps::DOUBLE / nullif(earlier.eps::DOUBLE, 0) - 1 AS eps_growth
FROM yearly_periods AS this
LEFT JOIN yearly_periods AS earlier ON earlier.symbol = this.symbol AND earlier.year = this.year - 1
