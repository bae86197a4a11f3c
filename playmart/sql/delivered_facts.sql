-- The fact rows of the log delivery against the song delivery.
SELECT DISTINCT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM delivered_events
JOIN delivered_songs ON artist = artist_name AND song = title
WHERE page = 'NextSong'
