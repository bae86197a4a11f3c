SELECT * FROM time_rows
