-- The fact rows of the log delivery against the known catalog that the history lacks.
SELECT start_time, user_id, level, song_id, artist_id, session_id, location, user_agent
FROM delivered_events
JOIN song_catalog ON artist = artist_name AND song = title
WHERE page = 'NextSong'
EXCEPT
SELECT * FROM facts
