-- Each logged order with its details from the dimensions.
-- uses: first_records, current_customers, current_restaurants, current_riders
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status,
       customer_name, restaurant_name, cuisine_type, rider_name, rider_vehicle_type
FROM first_records
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_restaurants USING (restaurant_id)
LEFT JOIN current_riders USING (rider_id)
