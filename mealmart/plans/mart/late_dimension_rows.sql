-- A new dimension row for every id that orders use and the dimension lacks.
-- uses: exported_customers, exported_restaurants, exported_riders
WITH used (table_name, member_id, fact_rows) AS (
    SELECT 'dim_customers', customer_id, count(*)
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id) GROUP BY ALL
    UNION ALL SELECT 'dim_restaurants', restaurant_id, count(*)
    FROM fact_orders ANTI JOIN dim_restaurants USING (restaurant_id) GROUP BY ALL
    UNION ALL SELECT 'dim_riders', rider_id, count(*)
    FROM fact_orders ANTI JOIN dim_riders USING (rider_id) GROUP BY ALL
),
exported AS (
    SELECT 'dim_customers' AS table_name, customer_id AS member_id, * FROM exported_customers
    UNION ALL BY NAME
    SELECT 'dim_restaurants' AS table_name, restaurant_id AS member_id, * FROM exported_restaurants
    UNION ALL BY NAME
    SELECT 'dim_riders' AS table_name, rider_id AS member_id, * FROM exported_riders
)
SELECT table_name, member_id, line_no IS NULL AS is_placeholder, fact_rows,
       exported.* EXCLUDE (table_name, member_id, customer_id, restaurant_id, rider_id,
                           file_name, line_no)
FROM used LEFT JOIN exported USING (table_name, member_id)
WHERE member_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY table_name, member_id ORDER BY file_name DESC, line_no DESC) = 1
