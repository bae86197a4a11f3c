SELECT 'songs' AS table_name, song_id AS id, title AS name, duration
FROM (SELECT DISTINCT * REPLACE (trunc(duration)::DECIMAL(18, 0) AS duration) FROM song_rows)
UNION ALL BY NAME
SELECT
    'artists' AS table_name,
    artist_id AS id,
    artist_name AS name,
    nullif(trim(artist_latitude), '')::DECIMAL(18, 0) AS latitude,
    nullif(trim(artist_longitude), '')::DECIMAL(18, 0) AS longitude
FROM artist_rows
