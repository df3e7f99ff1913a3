-- The good lines of the customer export, typed.
-- uses: export_lines
SELECT try_cast(fields[1] AS BIGINT) AS customer_id, fields[2] AS customer_name,
       fields[3] AS customer_email, fields[4] AS customer_phone, fields[5] AS customer_address,
       try_cast(fields[6] AS DATE) AS registration_date, file_name, line_no
FROM export_lines
WHERE source_table = 'customer_csv' AND reason IS NULL
