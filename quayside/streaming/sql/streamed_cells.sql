SELECT DISTINCT ON (row_key, column_name) * FROM json_writes WHERE feed_no = 3 ORDER BY load_id DESC
