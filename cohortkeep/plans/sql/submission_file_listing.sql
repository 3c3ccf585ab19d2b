SELECT * EXCLUDE (file_pos, basename) FROM listed_files
