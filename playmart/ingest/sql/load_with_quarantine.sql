SELECT
    file_path, line_no, outcome, bad_column,
    if(outcome = 'loaded', ts, NULL) AS ts,
    if(outcome = 'loaded', user_id, NULL) AS user_id
FROM checked_lines
WHERE feed = 'suspect'
