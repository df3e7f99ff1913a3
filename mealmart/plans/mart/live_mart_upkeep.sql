-- The daily report of a mart that was filled from the log and looked after twice.
-- uses: accepted_records, exported_customers, exported_restaurants, exported_riders
SELECT order_date::DATE AS order_day, count(*) AS order_count,
       count(*) FILTER (arrival_ts >= TIMESTAMP '2024-09-14') AS added_orders,
       count(*) FILTER (
           customer_id IS NOT NULL
               AND customer_id NOT IN (SELECT customer_id FROM exported_customers)
           OR restaurant_id IS NOT NULL
               AND restaurant_id NOT IN (SELECT restaurant_id FROM exported_restaurants)
           OR rider_id IS NOT NULL AND rider_id NOT IN (SELECT rider_id FROM exported_riders)
       ) AS orphan_orders,
       sum(order_value)::DECIMAL(18, 2) AS total_value
FROM accepted_records
GROUP BY order_day
