SELECT
    location,
    (row_number() OVER (PARTITION BY location ORDER BY listeners DESC, plays DESC, artist_id))::INT
        AS rank,
    artist_id,
    (SELECT min(artist_name) FROM song_catalog WHERE artist_id = c.artist_id) AS artist_name,
    listeners,
    plays
FROM (
    SELECT location, artist_id, count(DISTINCT user_id) AS listeners, count(*) AS plays
    FROM facts
    WHERE artist_id IS NOT NULL AND location <> ''
    GROUP BY ALL
) c
QUALIFY rank <= 5
