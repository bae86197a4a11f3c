SELECT
    *,
    (SELECT count(DISTINCT user_id) FROM matched_plays WHERE artist_id = s.artist_id)
        AS artist_listeners
FROM (
    SELECT song_id, min(title) AS title, min(artist_id) AS artist_id FROM song_rows GROUP BY ALL
) s
ANTI JOIN matched_plays USING (song_id)
