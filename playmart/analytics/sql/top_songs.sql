SELECT
    song_id,
    (row_number() OVER (ORDER BY count(*) DESC, song_id))::INT AS rank,
    (SELECT min(title) FROM song_catalog WHERE song_id = f.song_id) AS title,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners
FROM facts f
WHERE song_id IS NOT NULL
GROUP BY song_id
QUALIFY rank <= 100
