WITH artists AS (
    SELECT artist_id, count(*) AS plays, coalesce(sum(duration), 0)::DECIMAL(28, 5) AS track_seconds
    FROM facts
    LEFT JOIN (SELECT song_id, max(duration) AS duration FROM song_catalog GROUP BY ALL)
        USING (song_id)
    WHERE artist_id IS NOT NULL
    GROUP BY artist_id
)
SELECT
    artist_id,
    row_number() OVER by_plays AS rank,
    plays,
    track_seconds,
    plays / sum(plays) OVER () AS share,
    sum(plays) OVER by_plays / sum(plays) OVER () AS cumulative_share
FROM artists
WINDOW by_plays AS (ORDER BY plays DESC, artist_id)
