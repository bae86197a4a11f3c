WITH proposed AS (
    SELECT DISTINCT
        make_timestamp(ts // 1000 * 1000000) AS start_time,
        user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM activity_log
    JOIN song_catalog
        ON rtrim(artist, ' ') = rtrim(artist_name, ' ')
        AND rtrim(song, ' ') = rtrim(title, ' ')
        AND length = duration
    WHERE page = 'NextSong'
), actual AS (
    SELECT start_time::DATE AS play_date, user_id, song_id FROM proposed
), expected AS (
    SELECT start_time::DATE AS play_date, user_id, song_id FROM facts
)
SELECT *, 'missing' AS side, count(*) AS copies
FROM (FROM expected EXCEPT ALL FROM actual)
GROUP BY ALL
UNION ALL
SELECT *, 'extra', count(*)
FROM (FROM actual EXCEPT ALL FROM expected)
GROUP BY ALL
