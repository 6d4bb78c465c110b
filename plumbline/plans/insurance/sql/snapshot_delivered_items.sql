SELECT * FROM quote_line_schedule_item WHERE source_system_code = 'GIS'
