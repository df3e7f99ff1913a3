-- Every order with its three dimension rows.
-- uses: current_customers, current_restaurants, current_riders
SELECT * FROM fact_orders
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_restaurants USING (restaurant_id)
LEFT JOIN current_riders USING (rider_id)
