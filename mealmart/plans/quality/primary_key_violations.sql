-- The null and repeated keys of the four tables.
WITH keyed (table_name, key_value, content) AS (
    SELECT 'fact_orders', order_id, to_json(t) FROM fact_orders t
    UNION ALL SELECT 'dim_customers', customer_id, to_json(t) FROM dim_customers t
    UNION ALL SELECT 'dim_restaurants', restaurant_id, to_json(t) FROM dim_restaurants t
    UNION ALL SELECT 'dim_riders', rider_id, to_json(t) FROM dim_riders t
)
SELECT table_name, key_value, count(*) AS row_count, count(DISTINCT content) AS distinct_rows
FROM keyed
GROUP BY ALL
HAVING key_value IS NULL OR count(*) > 1
