-- uses: file_lines, mapped_headers
SELECT * EXCLUDE (line_number) FROM (
    SELECT file_id, dataset, line_number,
        fields[list_position(header_fields, 'symbol')] AS symbol,
        try_cast(regexp_extract(
            fields[list_position(header_fields, 'fiscal_year')], '^\d{4}-\d\d-\d\d'
        ) AS DATE) AS fiscal_year,
        measure,
        nullif(nullif(try_cast(regexp_extract(
            fields[list_position(header_fields, header)],
            '^ *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *$'
        ) AS DOUBLE), 'inf'), '-inf') AS amount
    FROM file_lines JOIN mapped_headers USING (dataset)
    WHERE line_number > 1 AND len(fields) <= len(header_fields)
        AND symbol != '' AND fiscal_year IS NOT NULL
) PIVOT (max(amount) FOR measure IN (
    revenue, net_income, operating_income, gross_profit, eps, ebitda, total_assets,
    total_liabilities, equity, current_assets, current_liabilities, long_term_debt, cash,
    operating_cashflow, free_cashflow, capex
))
