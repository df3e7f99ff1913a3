-- The good lines of the restaurant export, typed.
-- uses: export_lines
SELECT try_cast(fields[1] AS BIGINT) AS restaurant_id, fields[2] AS restaurant_name,
       fields[3] AS cuisine_type, fields[4] AS restaurant_address,
       try_cast(fields[5] AS DECIMAL(3, 1)) AS restaurant_rating, file_name, line_no
FROM export_lines
WHERE source_table = 'restaurant_csv' AND reason IS NULL
