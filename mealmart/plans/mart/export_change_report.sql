-- Per dimension column, what loading the export would change in the rows that both sides hold.
-- uses: current_customers, current_restaurants, current_riders
-- uses: exported_customers, exported_restaurants, exported_riders
WITH stored (table_name, id, content) AS (
    SELECT 'dim_customers', customer_id, to_json(t) FROM current_customers t
    UNION ALL SELECT 'dim_restaurants', restaurant_id, to_json(t) FROM current_restaurants t
    UNION ALL SELECT 'dim_riders', rider_id, to_json(t) FROM current_riders t
),
exported (table_name, id, file_name, line_no, content) AS (
    SELECT 'dim_customers', customer_id, file_name, line_no, to_json(t) FROM exported_customers t
    UNION ALL
    SELECT 'dim_restaurants', restaurant_id, file_name, line_no, to_json(t)
    FROM exported_restaurants t
    UNION ALL
    SELECT 'dim_riders', rider_id, file_name, line_no, to_json(t) FROM exported_riders t
),
latest AS (
    SELECT DISTINCT ON (table_name, id) * FROM exported ORDER BY file_name DESC, line_no DESC
),
cells AS (
    SELECT table_name, column_name,
           json_extract_string(old_row, column_name) AS old,
           json_extract_string(new_row, column_name) AS new
    FROM (
        SELECT table_name, unnest(json_keys(s.content)[2:]) AS column_name,
               s.content AS old_row, l.content AS new_row
        FROM stored s JOIN latest l USING (table_name, id)
    )
)
SELECT table_name, column_name, count(*) AS compared_rows,
       count(*) FILTER (old <> new) AS changed,
       count(*) FILTER (old IS NULL AND new IS NOT NULL) AS filled,
       count(*) FILTER (old IS NOT NULL AND new IS NULL) AS emptied
FROM cells
GROUP BY ALL
