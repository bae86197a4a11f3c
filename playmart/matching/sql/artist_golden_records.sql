WITH variants AS (
    SELECT
        *,
        try_cast(trim(artist_latitude) AS DECIMAL(18, 5)) AS latitude,
        try_cast(trim(artist_longitude) AS DECIMAL(18, 5)) AS longitude
    FROM (SELECT DISTINCT * FROM song_catalog WHERE artist_id IS NOT NULL)
), best_names AS (
    SELECT artist_id, artist_name AS name
    FROM variants
    WHERE artist_name <> ''
    GROUP BY artist_id, artist_name
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_name) = 1
), best_locations AS (
    SELECT artist_id, artist_location AS location
    FROM variants
    WHERE artist_location <> ''
    GROUP BY artist_id, artist_location
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, artist_location) = 1
), best_places AS (
    SELECT artist_id, latitude, longitude
    FROM variants
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY artist_id, latitude, longitude
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY count(*) DESC, latitude, longitude
    ) = 1
)
SELECT artist_id, name, location, latitude, longitude, songs
FROM (SELECT artist_id, count(DISTINCT song_id) AS songs FROM variants GROUP BY artist_id)
LEFT JOIN best_names USING (artist_id)
LEFT JOIN best_locations USING (artist_id)
LEFT JOIN best_places USING (artist_id)
