-- Holds for tables with rows; for an empty one the query gives a row of zeros per column.
WITH cells AS (
    SELECT 'activity_log' AS table_name, *
    FROM (SELECT {value: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM activity_log)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM (SELECT {value: COLUMNS(*)::VARCHAR, kind: typeof(COLUMNS(*))} FROM song_catalog)
    UNPIVOT (cell FOR column_name IN (COLUMNS(*)))
), counted AS (
    SELECT table_name, column_name, cell.value, cell.kind = 'VARCHAR' AS is_text, count(*) AS n
    FROM cells
    GROUP BY ALL
)
SELECT
    table_name,
    column_name,
    sum(n)::BIGINT AS row_count,
    sum(if(value IS NULL, n, 0))::BIGINT AS null_count,
    count(value) AS distinct_count,
    max(if(value IS NULL, 0, n)) AS top_count,
    if(is_text, sum(if(value = '', n, 0)), NULL)::BIGINT AS empty_count,
    if(is_text, max(strlen(value)), NULL)::INT AS max_bytes
FROM counted
GROUP BY table_name, column_name, is_text
