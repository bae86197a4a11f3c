SELECT
    ts, user_id, session_id, item_in_session, artist, song, song_id, artist_id,
    abs(length - duration)::DECIMAL(18, 5) AS length_gap,
    count(DISTINCT song_id) OVER (PARTITION BY play_no) AS candidate_songs
FROM (SELECT *, row_number() OVER () AS play_no FROM unique_plays)
LEFT JOIN song_catalog ON artist = artist_name AND song = title AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY length_gap NULLS LAST, song_id, artist_id NULLS LAST
) = 1
