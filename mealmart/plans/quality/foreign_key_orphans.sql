-- The orders' ids that no dimension holds.
SELECT * FROM (
    SELECT order_id, order_date, 'customer_id' AS key_column, customer_id AS missing_id
    FROM fact_orders ANTI JOIN dim_customers USING (customer_id)
    UNION ALL
    SELECT order_id, order_date, 'restaurant_id', restaurant_id
    FROM fact_orders ANTI JOIN dim_restaurants USING (restaurant_id)
    UNION ALL
    SELECT order_id, order_date, 'rider_id', rider_id
    FROM fact_orders ANTI JOIN dim_riders USING (rider_id)
)
WHERE missing_id IS NOT NULL
