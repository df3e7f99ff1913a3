-- The runs of missing order ids.
WITH neighbours AS (
    SELECT order_id, lag(order_id) OVER (ORDER BY order_id) AS previous FROM fact_orders
)
SELECT previous + 1 AS gap_start, order_id - 1 AS gap_end,
       (order_id::HUGEINT - previous - 1)::DECIMAL(20, 0) AS missing_ids
FROM neighbours
WHERE order_id::HUGEINT - previous > 1
