SELECT *, 'exact' AS match_kind FROM facts
UNION ALL
SELECT *, 'loose'
FROM (
    SELECT
        make_timestamp(ts // 1000 * 1000000),
        user_id, level, song_id, artist_id, session_id, location, user_agent
    FROM lost_plays
    JOIN normal_catalog USING (n_artist, n_title)
    EXCEPT
    SELECT * FROM facts
)
