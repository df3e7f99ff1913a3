-- The ids that each dimension holds.
SELECT * FROM (
    SELECT 'dim_customers' AS table_name, customer_id AS key_value FROM dim_customers
    UNION SELECT 'dim_restaurants', restaurant_id FROM dim_restaurants
    UNION SELECT 'dim_riders', rider_id FROM dim_riders
)
WHERE key_value IS NOT NULL
