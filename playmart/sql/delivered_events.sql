-- The valid events of the log delivery.
SELECT *, make_timestamp(ts // 1000 * 1000000) AS start_time
FROM checked_lines
WHERE feed = 'log' AND outcome = 'loaded'
