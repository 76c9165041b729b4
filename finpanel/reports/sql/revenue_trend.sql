-- uses: company_periods
SELECT id, symbol, name, year, revenue_b, revenue_growth_pct AS yoy_growth_pct,
    round((sum(revenue) OVER company)::DECIMAL(28, 0) * 0.000000001, 2)::DOUBLE
        AS cumulative_revenue_b,
    lag(revenue_b) OVER company AS prior_year_revenue_b
FROM company_periods
WINDOW company AS (PARTITION BY symbol ORDER BY fiscal_year, id)
