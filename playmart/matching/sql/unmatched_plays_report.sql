SELECT
    artist,
    song,
    CASE
        WHEN coalesce(n_artist, '') = '' OR coalesce(n_title, '') = '' THEN 'missing_text'
        WHEN EXISTS (FROM normal_catalog WHERE n_artist = p.n_artist AND n_title = p.n_title)
            THEN 'spelling'
        WHEN EXISTS (FROM normal_catalog WHERE n_artist = p.n_artist) THEN 'unknown_title'
        ELSE 'unknown_artist'
    END AS cause,
    count(*) AS plays,
    count(DISTINCT user_id) AS listeners
FROM lost_plays p
GROUP BY artist, song, n_artist, n_title
