WITH places AS (
    SELECT
        artist_id,
        try_cast(artist_latitude AS DOUBLE) AS latitude,
        try_cast(artist_longitude AS DOUBLE) AS longitude
    FROM song_catalog
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY latitude, longitude) = 1
)
SELECT
    (floor(latitude / 5) * 5)::INT AS cell_latitude,
    (floor(longitude / 5) * 5)::INT AS cell_longitude,
    count(*) AS plays,
    count(DISTINCT artist_id) AS artists,
    count(DISTINCT user_id) AS listeners
FROM facts
LEFT JOIN places USING (artist_id)
GROUP BY ALL
