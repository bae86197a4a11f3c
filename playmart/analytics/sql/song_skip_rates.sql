WITH timed AS (
    SELECT *, min(ts) OVER (
        PARTITION BY user_id, session_id ORDER BY ts
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    ) AS next_ts
    FROM unique_events
    WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    artist,
    song,
    count(*) AS plays,
    count(*) FILTER (next_ts - ts < length::DECIMAL(28, 5) * 500) AS skips,
    skips / plays AS skip_rate,
    avg(least((next_ts - ts) / 1000 / length, 1)) AS mean_completion
FROM timed
WHERE page = 'NextSong' AND artist IS NOT NULL AND song IS NOT NULL
    AND length > 0 AND next_ts IS NOT NULL
GROUP BY artist, song
