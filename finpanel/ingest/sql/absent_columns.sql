-- uses: file_lines, mapped_headers
SELECT file_id, dataset, file_name, header, measure
FROM csv_files
JOIN mapped_headers USING (dataset)
ANTI JOIN (SELECT file_id, unnest(fields) AS header FROM file_lines WHERE line_number = 1)
    USING (file_id, header)
