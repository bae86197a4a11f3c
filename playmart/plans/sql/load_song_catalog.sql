SELECT * EXCLUDE (file_path, modified_at, j) FROM delivered_songs
