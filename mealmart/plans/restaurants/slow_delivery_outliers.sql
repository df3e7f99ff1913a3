-- The deliveries beyond their restaurant's fence.
SELECT order_id, restaurant_id, rider_id, delivery_time,
       2.5 * quantile_cont(delivery_time, 0.75) OVER kitchen
       - 1.5 * quantile_cont(delivery_time, 0.25) OVER kitchen AS limit_minutes
FROM fact_orders
WHERE order_status = 'Delivered' AND restaurant_id IS NOT NULL AND delivery_time IS NOT NULL
WINDOW kitchen AS (PARTITION BY restaurant_id)
QUALIFY count(*) OVER kitchen >= 20 AND delivery_time > limit_minutes
