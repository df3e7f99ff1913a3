-- Each cuisine's orders by weekday and hour.
-- uses: cuisines
SELECT cuisine, isodow(order_date)::INT AS day_of_week, hour(order_date)::INT AS hour_of_day,
       count(*) AS order_count,
       count(*) / sum(count(*)) OVER (PARTITION BY cuisine) AS cuisine_share,
       avg(delivery_time) FILTER (order_status = 'Delivered') AS mean_delivery_time
FROM fact_orders LEFT JOIN cuisines USING (restaurant_id)
WHERE order_date IS NOT NULL
GROUP BY cuisine, day_of_week, hour_of_day
