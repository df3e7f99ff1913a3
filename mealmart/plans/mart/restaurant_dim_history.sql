-- The versions of each restaurant across the stored dimension and its export.
-- uses: current_restaurants, exported_restaurants
WITH latest AS (
    SELECT DISTINCT ON (restaurant_id) * EXCLUDE (file_name, line_no) FROM exported_restaurants
    ORDER BY file_name DESC, line_no DESC
)
SELECT *, DATE '2024-08-26' AS valid_from, NULL::DATE AS valid_to
FROM (SELECT * FROM current_restaurants INTERSECT SELECT * FROM latest)
UNION ALL
SELECT *, DATE '2024-08-26', DATE '2024-09-28'
FROM (SELECT * FROM current_restaurants EXCEPT SELECT * FROM latest)
UNION ALL
SELECT *, DATE '2024-09-28', NULL
FROM (SELECT * FROM latest EXCEPT SELECT * FROM current_restaurants)
