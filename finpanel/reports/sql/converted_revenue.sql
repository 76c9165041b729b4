WITH daily AS (
    SELECT currency, rate_date, arg_max(usd_per_unit, rate_id) AS usd_per_unit
    FROM exchange_rates WHERE usd_per_unit > 0 GROUP BY ALL
), rated AS (
    SELECT year(fiscal_year)::INT AS year, sector, revenue, if(currency = 'USD', 1, (
        SELECT avg(usd_per_unit) FROM daily
        WHERE daily.currency = company.currency AND rate_date BETWEEN fiscal_year - 364 AND fiscal_year
    )) AS rate
    FROM financial_history JOIN company_master AS company USING (symbol)
    WHERE fiscal_year IS NOT NULL
)
SELECT year, sector, sum(revenue * rate) AS revenue_usd, count(revenue * rate) AS converted_count,
    count(revenue) - converted_count AS unconverted_count
FROM rated
GROUP BY year, sector
