SELECT
    *,
    (SELECT min(title) FROM song_catalog WHERE song_id = f.song_id) AS title,
    (SELECT max(year) FROM song_catalog WHERE song_id = f.song_id AND year > 0) AS release_year,
    (SELECT min(artist_name) FROM song_catalog WHERE artist_id = f.artist_id) AS artist_name,
    (SELECT max(gender) FROM activity_log WHERE user_id = f.user_id) AS gender,
    hour(start_time)::INT AS hour,
    dayofweek(start_time)::INT AS weekday
FROM facts f
