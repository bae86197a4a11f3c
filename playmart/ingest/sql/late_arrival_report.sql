SELECT
    delivery_date,
    (delivery_date - make_timestamp(ts * 1000)::DATE)::INT AS days_late,
    count(*) AS records,
    count(*) FILTER (page = 'NextSong') AS plays,
    count(*) / sum(count(*)) OVER (PARTITION BY delivery_date) AS share
FROM delivered_events
GROUP BY delivery_date, days_late
