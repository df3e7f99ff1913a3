-- Each customer's recency, frequency and spend, scored from 1 to 5.
WITH totals AS (
    SELECT customer_id, (DATE '2024-09-01' - max(order_date)::DATE)::INT AS days_since,
           count(*) AS deliveries, sum(order_value)::DECIMAL(18, 2) AS spend
    FROM fact_orders
    WHERE order_status = 'Delivered'
      AND customer_id IS NOT NULL AND order_date IS NOT NULL AND order_value IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY days_since DESC) - 1) // count(*) OVER ())::INT
           AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY deliveries) - 1) // count(*) OVER ())::INT
           AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER ())::INT AS spend_score
FROM totals
