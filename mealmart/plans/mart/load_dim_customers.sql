-- The customer dimension as loaded from its export.
-- uses: exported_customers
SELECT * EXCLUDE (file_name, line_no) FROM exported_customers
