WITH counts AS (
    SELECT
        make_timestamp((floor(ts / 21600000)::BIGINT - slots_back) * 21600000000) AS window_start,
        artist,
        song,
        count(DISTINCT user_id) AS listeners
    FROM activity_log, range(4) AS earlier (slots_back)
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id IS NOT NULL
        AND artist IS NOT NULL AND song IS NOT NULL
    GROUP BY ALL
)
SELECT
    window_start,
    (row_number() OVER (PARTITION BY window_start ORDER BY listeners DESC, artist, song))::INT
        AS rank,
    artist,
    song,
    listeners
FROM counts
QUALIFY rank <= 10
