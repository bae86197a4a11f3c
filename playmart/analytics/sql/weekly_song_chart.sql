WITH weekly AS (
    SELECT
        date_trunc('week', start_time)::DATE AS week_start,
        song_id,
        count(DISTINCT user_id) AS listeners,
        count(*) AS plays
    FROM facts
    WHERE song_id IS NOT NULL AND start_time IS NOT NULL
    GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start ORDER BY listeners DESC, plays DESC, song_id
    )::INT AS rank
    FROM weekly
)
SELECT
    c.week_start, c.rank, c.song_id, c.listeners, c.plays,
    p.rank AS previous_rank,
    (count(*) OVER (PARTITION BY c.song_id ORDER BY c.week_start))::INT AS weeks_on_chart
FROM ranked c
LEFT JOIN ranked p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
WHERE c.rank <= 20
