-- The lines of the earlier restaurant exports, each file's name preceded by its export date.
SELECT export_date || file_name AS file_name, line_no, line_text FROM restaurant_exports
