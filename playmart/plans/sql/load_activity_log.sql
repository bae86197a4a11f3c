SELECT * EXCLUDE (feed, file_path, line_no, j, bad_column, outcome, delivery_date, start_time)
FROM delivered_events
