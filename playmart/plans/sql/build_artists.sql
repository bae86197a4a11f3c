SELECT
    artist_id,
    artist_name AS name,
    artist_location AS location,
    nullif(trim(artist_latitude), '')::DECIMAL(18, 5) AS latitude,
    nullif(trim(artist_longitude), '')::DECIMAL(18, 5) AS longitude
FROM artist_rows
