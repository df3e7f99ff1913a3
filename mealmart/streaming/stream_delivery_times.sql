-- Delivery speed per hour and vehicle, from each order's first delivered record.
-- uses: valid_records, vehicles
WITH delivered AS (
    SELECT * FROM valid_records
    WHERE order_status = 'Delivered'
    QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
)
SELECT date_trunc('hour', order_date) AS order_hour, vehicle, count(*) AS deliveries,
       avg(delivery_time) AS mean_minutes, max(delivery_time) AS max_minutes,
       count(*) FILTER (delivery_time > 60) AS over_an_hour
FROM delivered LEFT JOIN vehicles USING (rider_id)
WHERE order_date IS NOT NULL AND delivery_time IS NOT NULL
GROUP BY ALL
