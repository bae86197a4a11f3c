-- Holds for tables with rows; for an empty one the query gives a row of zeros per column.
WITH cells AS (
    SELECT 'staging_events' AS table_name, *
    FROM (
        SELECT COLUMNS(
            * EXCLUDE (feed, file_path, line_no, j, bad_column, outcome, delivery_date, start_time)
        )::VARCHAR
        FROM delivered_events
    ) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'staging_songs', *
    FROM (SELECT COLUMNS(* EXCLUDE (file_path, modified_at, j))::VARCHAR FROM delivered_songs)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(cell) AS null_count,
    count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY ALL
