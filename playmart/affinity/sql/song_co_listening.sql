WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song_id) AS sessions
    FROM (
        SELECT DISTINCT user_id, session_id, song_id
        FROM matched_plays
        WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND song_id IS NOT NULL
    )
), neighbours AS (
    SELECT
        a.song_id,
        b.song_id AS other_song_id,
        count(*) AS shared_sessions,
        count(*) / (a.sessions + b.sessions - count(*)) AS similarity
    FROM heard a
    JOIN heard b USING (user_id, session_id)
    WHERE a.song_id <> b.song_id
    GROUP BY a.song_id, b.song_id, a.sessions, b.sessions
    HAVING count(*) >= 3
)
SELECT
    song_id,
    (row_number() OVER (PARTITION BY song_id ORDER BY similarity DESC, other_song_id))::INT AS rank,
    other_song_id,
    shared_sessions,
    similarity
FROM neighbours
QUALIFY rank <= 10
