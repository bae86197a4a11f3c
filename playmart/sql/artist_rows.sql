-- The artist dimension, with its coordinates still as text.
SELECT DISTINCT artist_id, artist_name, artist_location, artist_latitude, artist_longitude
FROM song_catalog
WHERE artist_id IS NOT NULL
