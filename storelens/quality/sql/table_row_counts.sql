SELECT output_name AS table_name, row_count FROM full_refresh_resume WHERE stage <> 'analysis'
