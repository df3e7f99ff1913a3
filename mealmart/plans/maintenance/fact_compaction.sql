-- One row per order id, and how many there were.
SELECT DISTINCT ON (order_id) *, count(*) OVER (PARTITION BY order_id) AS source_rows
FROM fact_orders
WHERE order_id IS NOT NULL
ORDER BY ALL
