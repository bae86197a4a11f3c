-- The plays of the history with identical rows counted once.
SELECT * FROM unique_events WHERE page = 'NextSong'
