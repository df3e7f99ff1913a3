-- One scorecard per restaurant, idle ones included.
WITH visits AS (
    SELECT *,
           count(DISTINCT order_date::DATE) OVER (PARTITION BY restaurant_id, customer_id) AS dates
    FROM fact_orders
),
listed AS (SELECT DISTINCT restaurant_id, true AS is_listed FROM dim_restaurants)
SELECT restaurant_id, count(is_listed) > 0 AS in_dimension, count(dates) AS order_count,
       count(*) FILTER (order_status = 'Cancelled') / nullif(count(dates), 0) AS cancel_rate,
       count(DISTINCT customer_id) AS customer_count,
       count(DISTINCT customer_id) FILTER (dates >= 2) AS returning_customers,
       (sum(order_value) FILTER (order_status = 'Delivered'))::DECIMAL(18, 2) AS revenue,
       median(delivery_time) FILTER (order_status = 'Delivered') AS median_minutes
FROM visits FULL JOIN listed USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
GROUP BY ALL
