WITH delivered AS (
    SELECT
        file_path,
        json_array(*COLUMNS(
            * EXCLUDE (feed, file_path, line_no, j, bad_column, outcome, delivery_date, start_time)
        )) AS event
    FROM delivered_events
), sorted AS (
    SELECT
        file_path,
        event IN (SELECT json_array(*COLUMNS(*)) FROM activity_log) AS staged,
        row_number() OVER (PARTITION BY event ORDER BY file_path) AS copy_no
    FROM delivered
)
SELECT
    file_path,
    count(*) AS records,
    count(*) FILTER (staged) AS already_staged,
    count(*) FILTER (NOT staged AND copy_no > 1) AS repeated,
    count(*) FILTER (NOT staged AND copy_no = 1) AS new_events
FROM sorted
GROUP BY file_path
