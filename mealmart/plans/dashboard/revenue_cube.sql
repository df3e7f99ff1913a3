-- Delivery totals for every subset of month, cuisine and vehicle.
-- uses: cuisines, vehicles
WITH classified AS (
    SELECT *, date_trunc('month', order_date)::DATE AS order_month
    FROM fact_orders LEFT JOIN cuisines USING (restaurant_id) LEFT JOIN vehicles USING (rider_id)
    WHERE order_status = 'Delivered'
)
SELECT grouping(order_month, cuisine, vehicle)::INT AS rolled_up, order_month, cuisine, vehicle,
       count(*) AS deliveries, count(DISTINCT customer_id) AS customer_count,
       sum(order_value)::DECIMAL(18, 2) AS revenue,
       sum(delivery_fee)::DECIMAL(18, 2) AS total_fees,
       sum(tip_amount)::DECIMAL(18, 2) AS total_tips
FROM classified
GROUP BY CUBE (order_month, cuisine, vehicle)
