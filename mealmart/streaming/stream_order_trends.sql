-- The logged orders' totals per ten minutes and status.
-- uses: first_records
SELECT time_bucket(INTERVAL 10 MINUTE, order_date) AS window_start, order_status,
       count(*) AS order_count,
       sum(order_value)::DECIMAL(18, 2) AS total_value,
       sum(delivery_fee)::DECIMAL(18, 2) AS total_fees,
       sum(tip_amount)::DECIMAL(18, 2) AS total_tips
FROM first_records
WHERE order_date IS NOT NULL
GROUP BY ALL
