WITH events AS (
    SELECT
        make_timestamp(ts // 1000 * 1000000)::DATE AS event_date,
        page = 'NextSong' AS is_play,
        (SELECT count(*) FROM song_catalog WHERE artist_name = artist AND title = song) AS matches
    FROM activity_log
)
SELECT
    event_date,
    count(*) AS staged_rows,
    count(*) FILTER (is_play) AS play_rows,
    count(*) FILTER (is_play AND matches = 0) AS unmatched_rows,
    sum(if(is_play, matches, 0))::BIGINT AS joined_rows,
    (SELECT count(*) FROM facts WHERE start_time::DATE IS NOT DISTINCT FROM event_date)
        AS fact_rows,
    1 - unmatched_rows / nullif(play_rows, 0) AS match_rate
FROM events
GROUP BY event_date
