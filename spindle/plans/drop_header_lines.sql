-- Scan lines that are not headers (raw text starting with 'key').
SELECT path, line_no, value FROM main_text WHERE NOT starts_with(value, 'key')
