SELECT table_name, step_no, if(step_no <= 4, 'first', 'restart') AS written_by, row_count
FROM loaded_tables
