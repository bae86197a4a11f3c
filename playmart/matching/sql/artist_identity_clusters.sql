WITH RECURSIVE credits AS (
    SELECT DISTINCT artist_id, nullif(n_artist, '') AS name
    FROM normal_catalog
    WHERE artist_id <> ''
), reachable (artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM credits
    UNION
    SELECT r.artist_id, b.artist_id
    FROM reachable r
    JOIN credits a ON a.artist_id = r.other_id
    JOIN credits b ON b.name = a.name
), members AS (
    SELECT artist_id, min(other_id) AS cluster_id FROM reachable GROUP BY artist_id
)
SELECT DISTINCT
    artist_id,
    cluster_id,
    count(DISTINCT artist_id) OVER (PARTITION BY cluster_id) AS cluster_size,
    count(DISTINCT name) OVER (PARTITION BY cluster_id) AS cluster_names
FROM members
JOIN credits USING (artist_id)
