WITH storable AS (
    SELECT symbol,
        CASE WHEN length(name) BETWEEN 1 AND 100 THEN name END AS name,
        CASE WHEN length(sector) BETWEEN 1 AND 100 THEN sector END AS sector,
        CASE WHEN length(industry) BETWEEN 1 AND 150 THEN industry END AS industry,
        CASE WHEN length(country) BETWEEN 1 AND 50 THEN country END AS country,
        CASE WHEN length(currency) BETWEEN 1 AND 10 THEN currency END AS currency,
        market_cap
    FROM company_info
    WHERE length(symbol) BETWEEN 1 AND 10
), incoming AS (
    SELECT * FROM storable
    QUALIFY row_number() OVER (
        PARTITION BY symbol ORDER BY name, sector, industry, country, market_cap, currency
    ) = 1
), merged AS (
    SELECT symbol, coalesce(i.name, m.name) AS name, coalesce(i.sector, m.sector) AS sector,
        coalesce(i.industry, m.industry) AS industry, coalesce(i.country, m.country) AS country,
        coalesce(i.currency, m.currency) AS currency,
        coalesce(i.market_cap, m.market_cap) AS market_cap
    FROM company_master AS m FULL JOIN incoming AS i USING (symbol)
)
SELECT *,
    CASE WHEN symbol NOT IN (SELECT symbol FROM company_master) THEN 'inserted'
         WHEN symbol IN (SELECT symbol FROM (FROM merged EXCEPT FROM company_master)) THEN 'updated'
         ELSE 'kept' END AS action
FROM merged
