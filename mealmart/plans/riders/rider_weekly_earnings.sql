-- Each rider's weekly pay, with every order paid once.
WITH paid AS (
    SELECT DISTINCT ON (order_id) * FROM fact_orders
    WHERE order_status = 'Delivered'
      AND order_id IS NOT NULL AND rider_id IS NOT NULL AND order_date IS NOT NULL
    ORDER BY ALL
)
SELECT rider_id, date_trunc('week', order_date)::DATE AS week_start, count(*) AS deliveries,
       count(DISTINCT order_date::DATE) AS active_days,
       coalesce(sum(delivery_fee), 0)::DECIMAL(18, 2) AS total_fees,
       coalesce(sum(tip_amount), 0)::DECIMAL(18, 2) AS total_tips,
       (total_fees + total_tips)::DECIMAL(18, 2) AS earnings
FROM paid
GROUP BY rider_id, week_start
