-- uses: file_lines
SELECT file_id, symbol, name, sector, industry, country,
    CASE WHEN cap = floor(cap) THEN try_cast(cap AS BIGINT) END AS market_cap, currency
FROM (
    SELECT file_id,
        fields[list_position(header_fields, 'symbol')] AS symbol,
        known[list_position(header_fields, 'name')] AS name,
        known[list_position(header_fields, 'sector')] AS sector,
        known[list_position(header_fields, 'industry')] AS industry,
        known[list_position(header_fields, 'country')] AS country,
        try_cast(known[list_position(header_fields, 'market_cap')] AS DECIMAL(38, 12)) AS cap,
        known[list_position(header_fields, 'currency')] AS currency
    FROM (
        SELECT *, [
            CASE WHEN f NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
                 THEN f END
            FOR f IN fields
        ] AS known
        FROM file_lines
    )
    WHERE dataset = 'company_info' AND line_number > 1 AND len(fields) <= len(header_fields)
)
WHERE symbol != ''
