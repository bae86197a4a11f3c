WITH stored AS (
    SELECT *
    FROM song_rows
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
            artist_id DESC NULLS LAST
    ) = 1
), delivered AS (
    SELECT song_id, title, artist_id, year, duration
    FROM delivered_songs
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY modified_at DESC, file_path DESC) = 1
)
SELECT *, 'kept' AS change FROM stored ANTI JOIN delivered USING (song_id)
UNION ALL
SELECT *, 'inserted' FROM delivered ANTI JOIN stored USING (song_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM delivered INTERSECT FROM stored)
UNION ALL
SELECT *, 'updated' FROM (FROM delivered EXCEPT FROM stored) SEMI JOIN stored USING (song_id)
