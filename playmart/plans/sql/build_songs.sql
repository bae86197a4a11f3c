SELECT * FROM song_rows
