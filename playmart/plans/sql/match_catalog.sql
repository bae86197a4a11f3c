SELECT
    ts, make_timestamp(ts // 1000 * 1000000) AS start_time,
    user_id, session_id, artist, song, song_id, artist_id
FROM activity_log
JOIN (SELECT DISTINCT artist_name, title, song_id, artist_id FROM song_catalog)
    ON artist = artist_name AND song = title
WHERE page = 'NextSong'
