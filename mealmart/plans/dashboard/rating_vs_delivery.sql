-- Outcomes by the rating of restaurants and of riders.
WITH rated AS (
    SELECT *, 'restaurant' AS rated_party,
           (SELECT min(restaurant_rating) FROM dim_restaurants d
            WHERE d.restaurant_id = f.restaurant_id) AS rating
    FROM fact_orders f
    UNION ALL
    SELECT *, 'rider', (SELECT min(rider_rating) FROM dim_riders d WHERE d.rider_id = f.rider_id)
    FROM fact_orders f
)
SELECT rated_party, floor(rating)::INT AS rating_band, count(*) AS order_count,
       count(*) FILTER (order_status = 'Cancelled') / count(*) AS cancel_rate,
       avg(delivery_time) FILTER (order_status = 'Delivered') AS mean_delivery_time,
       avg(tip_amount) FILTER (order_status = 'Delivered') AS mean_tip
FROM rated
GROUP BY ALL
