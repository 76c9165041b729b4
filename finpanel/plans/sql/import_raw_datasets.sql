-- uses: file_lines, rejected_file_lines, mapped_headers
WITH known AS (
    SELECT dataset, header FROM mapped_headers
    UNION ALL
    SELECT 'company_info', unnest(['name', 'sector', 'industry', 'country', 'market_cap', 'currency'])
), delivered AS (
    FROM known SEMI JOIN (SELECT dataset, unnest(header_fields) AS header FROM file_lines)
        USING (dataset, header)
), accepted AS (
    FROM file_lines ANTI JOIN rejected_file_lines USING (file_id, line) WHERE line_number > 1
), filled AS (
    SELECT dataset, fields[list_position(header_fields, header)] AS field
    FROM accepted JOIN delivered USING (dataset)
    WHERE field != '' AND NOT (
        dataset = 'company_info' AND field IN ('NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None')
    )
)
SELECT dataset, count(line) AS row_count,
    count(DISTINCT fields[list_position(header_fields, 'symbol')]) AS company_count,
    (SELECT (count(*) + if(d.dataset = 'company_info', 1, 2))::INT
     FROM delivered WHERE dataset = d.dataset) AS column_count,
    (SELECT count(*) FROM filled WHERE dataset = d.dataset) AS value_count
FROM (SELECT DISTINCT dataset FROM known) AS d LEFT JOIN accepted USING (dataset)
GROUP BY dataset
