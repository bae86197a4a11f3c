-- The songs of the song delivery. Unquoted coordinates are cut from the text to keep their digits.
SELECT
    file_path, modified_at, j,
    nullif(j ->> 'num_songs', '')::INT AS num_songs,
    j ->> 'artist_id' AS artist_id,
    coalesce(
        nullif(regexp_extract(j, '"artist_latitude"\s*:\s*([-\d][-+.eE\d]*)', 1), ''),
        j ->> 'artist_latitude'
    ) AS artist_latitude,
    coalesce(
        nullif(regexp_extract(j, '"artist_longitude"\s*:\s*([-\d][-+.eE\d]*)', 1), ''),
        j ->> 'artist_longitude'
    ) AS artist_longitude,
    j ->> 'artist_location' AS artist_location,
    j ->> 'artist_name' AS artist_name,
    j ->> 'song_id' AS song_id,
    j ->> 'title' AS title,
    nullif(j ->> 'duration', '')::DECIMAL(18, 5) AS duration,
    nullif(j ->> 'year', '')::INT AS year
FROM (
    SELECT *, CASE WHEN regexp_matches(body, '^\s*\{') AND json_valid(body) THEN body END AS j
    FROM song_files
)
WHERE j IS NOT NULL
