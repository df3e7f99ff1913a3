-- Delivery time statistics by rider, vehicle and cuisine.
-- uses: cuisines, vehicles
WITH grouped AS (
    SELECT unnest(['rider', 'vehicle', 'cuisine']) AS group_kind,
           unnest([rider_id::VARCHAR, vehicle, cuisine]) AS group_value, delivery_time
    FROM fact_orders LEFT JOIN cuisines USING (restaurant_id) LEFT JOIN vehicles USING (rider_id)
    WHERE order_status = 'Delivered' AND delivery_time IS NOT NULL
)
SELECT group_kind, group_value, count(*) AS deliveries, avg(delivery_time) AS mean_minutes,
       min(delivery_time) AS min_minutes, max(delivery_time) AS max_minutes,
       quantile_cont(delivery_time, 0.5) AS median_minutes,
       quantile_cont(delivery_time, 0.9) AS p90_minutes
FROM grouped
GROUP BY ALL
