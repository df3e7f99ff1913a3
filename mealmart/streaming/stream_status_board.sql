-- Each restaurant's orders by their latest status.
-- uses: last_records
SELECT restaurant_id, order_status, count(*) AS order_count,
       sum(order_value)::DECIMAL(18, 2) AS total_value
FROM last_records
GROUP BY ALL
