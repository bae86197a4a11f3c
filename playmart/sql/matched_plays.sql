-- Each play, once for every catalog row with exactly its artist and title.
SELECT e.*, make_timestamp(ts // 1000 * 1000000) AS start_time, song_id, artist_id
FROM activity_log e
JOIN song_catalog ON artist = artist_name AND song = title
WHERE page = 'NextSong'
