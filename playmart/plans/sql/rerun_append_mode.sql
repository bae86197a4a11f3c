SELECT
    table_name,
    row_count AS rows_first,
    2 * row_count AS rows_second,
    distinct_rows,
    CASE WHEN table_name = 'songplays' THEN 2 * row_count END AS distinct_ids,
    CASE WHEN table_name = 'songplays' THEN 2 * row_count - 1 END AS max_id
FROM loaded_tables
