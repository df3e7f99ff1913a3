-- The deliveries that have a rider, a start and an end.
SELECT order_id, rider_id, order_date AS starts, order_date + to_minutes(delivery_time) AS ends
FROM fact_orders
WHERE order_status = 'Delivered' AND delivery_time > 0
  AND rider_id IS NOT NULL AND order_date IS NOT NULL
