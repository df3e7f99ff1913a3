-- The good lines of the rider export, typed.
-- uses: export_lines
SELECT try_cast(fields[1] AS BIGINT) AS rider_id, fields[2] AS rider_name,
       fields[3] AS rider_phone, fields[4] AS rider_vehicle_type, fields[5] AS vehicle_id,
       try_cast(fields[6] AS DECIMAL(3, 1)) AS rider_rating, file_name, line_no
FROM export_lines
WHERE source_table = 'rider_csv' AND reason IS NULL
