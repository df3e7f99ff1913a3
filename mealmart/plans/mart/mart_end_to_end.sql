-- Deliveries per cuisine and day in a mart built from the exports and the record log.
-- uses: accepted_records, exported_restaurants
SELECT cuisine, order_date::DATE AS order_day, count(*) AS deliveries,
       sum(order_value)::DECIMAL(18, 2) AS revenue, avg(delivery_time) AS mean_delivery_time
FROM accepted_records
LEFT JOIN (
    SELECT restaurant_id, min(cuisine_type) AS cuisine FROM exported_restaurants GROUP BY ALL
) USING (restaurant_id)
WHERE order_status = 'Delivered'
GROUP BY ALL
