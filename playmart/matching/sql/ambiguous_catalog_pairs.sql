SELECT *, plays * (candidates - 1) AS surplus_matches
FROM (
    SELECT
        artist_name,
        title,
        count(DISTINCT (song_id, artist_id)) AS candidates,
        count(*) AS catalog_rows,
        (max(duration) - min(duration))::DECIMAL(18, 5) AS duration_spread,
        (SELECT count(*) FROM unique_plays WHERE artist = artist_name AND song = title) AS plays
    FROM song_catalog
    WHERE artist_name IS NOT NULL AND title IS NOT NULL
    GROUP BY artist_name, title
)
WHERE candidates > 1
