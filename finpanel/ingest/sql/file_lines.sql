-- The non-empty lines of every delivered file, split into fields, beside the file's header.
SELECT *, first(fields) OVER (PARTITION BY file_id ORDER BY line_number) AS header_fields
FROM (
    SELECT file_id, dataset, line_number, line, [
        CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM (
        SELECT file_id, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_number
        FROM (
            SELECT *, [l FOR l IN regexp_split_to_array(csv_text, '\r?\n') IF l != ''] AS lines
            FROM csv_files
        )
    )
)
