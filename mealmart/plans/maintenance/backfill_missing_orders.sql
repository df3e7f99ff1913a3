-- The logged orders that the fact table lacks.
-- uses: first_records
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status
FROM first_records ANTI JOIN fact_orders USING (order_id)
