SELECT
    file_path,
    count(*) FILTER (outcome = 'loaded') AS staged_rows,
    count(*) FILTER (outcome <> 'loaded') AS rejected_rows,
    count(*) FILTER (outcome = 'loaded' AND page = 'NextSong') AS play_rows,
    min(ts) FILTER (outcome = 'loaded') AS min_ts,
    max(ts) FILTER (outcome = 'loaded') AS max_ts
FROM checked_lines
WHERE feed = 'log'
GROUP BY file_path
