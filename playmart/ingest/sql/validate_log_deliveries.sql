SELECT
    file_path,
    count(outcome) AS records,
    count(*) FILTER (outcome <> 'loaded') AS invalid_records,
    min(line_no) FILTER (outcome <> 'loaded') AS first_invalid_line,
    invalid_records = 0 AS accepted,
    if(accepted, records, 0) AS staged_rows
FROM suspect_lines
LEFT JOIN (SELECT * FROM checked_lines WHERE feed = 'suspect') USING (file_path, line_no)
GROUP BY file_path
