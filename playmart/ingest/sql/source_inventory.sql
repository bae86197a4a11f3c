SELECT
    'log' AS feed,
    file_path,
    sum(strlen(line_text) + 1)::BIGINT AS size_bytes,
    count(*) FILTER (regexp_matches(line_text, '[^ \t\r\n]')) AS records
FROM log_lines
GROUP BY file_path
UNION ALL
SELECT 'song', file_path, strlen(body), regexp_matches(body, '[^ \t\r\n]')::BIGINT
FROM song_files
WHERE body <> ''
