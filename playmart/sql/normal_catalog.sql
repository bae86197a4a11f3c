-- The catalog with the normal forms of artist name and title.
SELECT
    *,
    trim(regexp_replace(lower(nfc_normalize(artist_name)), '[\t-\r ]+', ' ', 'g'), ' ') AS n_artist,
    trim(regexp_replace(lower(nfc_normalize(title)), '[\t-\r ]+', ' ', 'g'), ' ') AS n_title
FROM song_catalog
