-- Each order's view of its restaurant's last hour of orders and last week of deliveries.
WITH happenings AS (
    SELECT order_id, restaurant_id, order_date, true AS is_order, NULL AS minutes FROM fact_orders
    UNION ALL
    SELECT NULL, restaurant_id, order_date + to_minutes(delivery_time), NULL, delivery_time
    FROM fact_orders
    WHERE order_status = 'Delivered' AND delivery_time > 0
)
SELECT order_id, restaurant_id, order_date,
       count(is_order) OVER last_hour AS orders_last_hour,
       count(minutes) OVER last_week AS finished_last_week,
       avg(minutes) OVER last_week AS mean_minutes_last_week
FROM happenings
WHERE restaurant_id IS NOT NULL AND order_date IS NOT NULL
WINDOW last_hour AS (PARTITION BY restaurant_id ORDER BY order_date
                     RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
       last_week AS (PARTITION BY restaurant_id ORDER BY order_date
                     RANGE BETWEEN INTERVAL 7 DAY PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING)
QUALIFY is_order
