WITH objects AS (
    SELECT feed, file_path, j, [
        'artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level',
        'location', 'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts',
        'userAgent', 'userId'
    ] AS declared_keys
    FROM checked_lines
    WHERE feed = 'log' AND j IS NOT NULL
    UNION ALL
    SELECT 'song', file_path, j, [
        'num_songs', 'artist_id', 'artist_latitude', 'artist_longitude', 'artist_location',
        'artist_name', 'song_id', 'title', 'duration', 'year'
    ]
    FROM delivered_songs
), members AS (
    SELECT *, json_type(j, '$."' || json_key || '"') AS found
    FROM (SELECT *, unnest(list_distinct(json_keys(j) || declared_keys)) AS json_key FROM objects)
)
SELECT
    feed,
    json_key,
    CASE
        WHEN found IS NULL THEN 'missing'
        WHEN found = 'VARCHAR' THEN 'string'
        WHEN found IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(found)
        ELSE 'number'
    END AS json_type,
    list_contains(declared_keys, json_key) AS declared,
    count(*) AS records,
    count(DISTINCT file_path) AS files,
    min(file_path) AS first_file
FROM members
GROUP BY ALL
