-- How often one song directly follows a different one within a session.
SELECT song_id, next_song_id, count(*) AS transitions
FROM (
    SELECT
        min(song_id) AS song_id,
        lead(min(song_id)) OVER (PARTITION BY user_id, session_id ORDER BY ts) AS next_song_id
    FROM matched_plays p
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL
        AND ts IS NOT NULL AND p.song_id IS NOT NULL
    GROUP BY user_id, session_id, ts
)
WHERE song_id <> next_song_id
GROUP BY ALL
