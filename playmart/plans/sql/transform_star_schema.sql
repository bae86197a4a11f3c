-- Holds for tables with rows; for an empty one the query gives a row of zeros per column.
WITH stored (table_name, record) AS (
    SELECT 'songplays', to_json(t) FROM (SELECT row_number() OVER () AS songplay_id, * FROM facts) t
    UNION ALL
    SELECT 'users', to_json(t) FROM user_rows t
    UNION ALL
    SELECT 'songs', to_json(t) FROM song_rows t
    UNION ALL
    SELECT 'time', to_json(t) FROM time_rows t
    UNION ALL
    SELECT 'artists', to_json({
        artist_id: artist_id,
        name: artist_name,
        location: artist_location,
        latitude: nullif(trim(artist_latitude), '')::DECIMAL(18, 5),
        longitude: nullif(trim(artist_longitude), '')::DECIMAL(18, 5)
    })
    FROM artist_rows
)
SELECT
    table_name,
    column_name,
    count(*) AS row_count,
    count(*) - count(record ->> column_name) AS null_count,
    count(DISTINCT record ->> column_name) AS distinct_count
FROM (SELECT *, unnest(json_keys(record)) AS column_name FROM stored)
GROUP BY ALL
