-- The export lines that cannot be loaded.
-- uses: export_lines
SELECT source_table, file_name, line_no, line_text, reason
FROM export_lines
WHERE reason IS NOT NULL
