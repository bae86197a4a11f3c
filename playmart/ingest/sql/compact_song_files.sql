SELECT
    file_path AS source_path,
    song_id,
    title,
    list_unique(json_keys(j) || ['source_path'])::INT AS key_count
FROM delivered_songs
