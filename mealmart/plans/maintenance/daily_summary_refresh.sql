-- The daily restaurant summary, built from scratch over stored and new orders.
-- uses: backfill_missing_orders
SELECT order_date::DATE AS order_day, restaurant_id, count(*) AS order_count,
       count(*) FILTER (added) AS added_orders, sum(order_value)::DECIMAL(18, 2) AS total_value
FROM (
    SELECT *, false AS added FROM fact_orders
    UNION ALL SELECT *, true FROM backfill_missing_orders
)
GROUP BY ALL
