-- uses: file_lines
SELECT file_id, dataset, file_name, line, CASE
    WHEN dataset NOT IN ('income_statements', 'balance_sheets', 'cash_flows', 'company_info')
        THEN 'unknown_dataset'
    WHEN len(fields) > len(header_fields) THEN 'too_many_fields'
    WHEN coalesce(fields[list_position(header_fields, 'symbol')], '') = '' THEN 'no_symbol'
    WHEN dataset != 'company_info' AND try_cast(regexp_extract(
        fields[list_position(header_fields, 'fiscal_year')], '^\d{4}-\d\d-\d\d'
    ) AS DATE) IS NULL THEN 'unreadable_date'
END AS reason
FROM file_lines JOIN csv_files USING (file_id, dataset)
WHERE line_number > 1 AND reason IS NOT NULL
