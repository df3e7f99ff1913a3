-- The restaurant dimension as loaded from its export.
-- uses: exported_restaurants
SELECT * EXCLUDE (file_name, line_no) FROM exported_restaurants
