-- The unique plays without an exact match, with the normal forms of artist and title.
SELECT
    *,
    trim(regexp_replace(lower(nfc_normalize(artist)), '[\t-\r ]+', ' ', 'g'), ' ') AS n_artist,
    trim(regexp_replace(lower(nfc_normalize(song)), '[\t-\r ]+', ' ', 'g'), ' ') AS n_title
FROM unique_plays
ANTI JOIN song_catalog ON artist = artist_name AND song = title
