-- The orders that closely follow a like order with another id.
WITH placed AS (
    SELECT DISTINCT order_id, customer_id, restaurant_id, order_value, order_date FROM fact_orders
)
SELECT *, lag(order_id) OVER alike AS previous_order_id,
       lag(order_date) OVER alike AS previous_order_date
FROM placed
WHERE COLUMNS(*) IS NOT NULL
WINDOW alike AS (PARTITION BY customer_id, restaurant_id, order_value ORDER BY order_date, order_id)
QUALIFY previous_order_id <> order_id AND order_date <= previous_order_date + INTERVAL 10 MINUTE
