-- uses: payload_profiles
SELECT symbol, name, sector, industry, country, market_cap, currency
FROM universe LEFT JOIN (SELECT * FROM payload_profiles WHERE is_newest) USING (symbol)
