-- The rider dimension as loaded from its export.
-- uses: exported_riders
SELECT * EXCLUDE (file_name, line_no) FROM exported_riders
