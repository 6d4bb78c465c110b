SELECT column_name, column_type FROM (DESCRIBE quote_line_schedule_item)
