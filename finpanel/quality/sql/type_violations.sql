-- uses: clean_panel, panel_numbers, mapped_headers
SELECT *, count(*) AS row_count FROM (
    SELECT symbol, fiscal_year, column_name, CASE
        WHEN column_name = 'eps' THEN CASE WHEN abs(number) >= 1e8 THEN 'overflow' END
        WHEN column_name = 'market_cap' OR column_name IN (SELECT measure FROM mapped_headers) THEN
            CASE WHEN number >= 2 ** 63 OR number < -(2 ** 63) THEN 'overflow'
                 WHEN number != floor(number) THEN 'fraction' END
        WHEN abs(number) >= 1e4 THEN 'overflow'
    END AS problem
    FROM panel_numbers
    UNION ALL
    SELECT symbol, fiscal_year, column_name, CASE WHEN length(content) > most THEN 'too_long' END
    FROM (
        SELECT symbol, fiscal_year,
            unnest(['symbol', 'name', 'sector', 'industry', 'country', 'currency']) AS column_name,
            unnest([symbol, name, sector, industry, country, currency]) AS content,
            unnest([10, 100, 100, 150, 50, 10]) AS most
        FROM clean_panel
    )
)
WHERE problem IS NOT NULL
GROUP BY ALL
