SELECT
    user_id,
    session_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS events,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) FILTER (status >= 400) AS errors,
    count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
    first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM session_events
GROUP BY user_id, session_id
