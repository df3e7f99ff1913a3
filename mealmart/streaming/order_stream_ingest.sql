-- The fact table after ingesting the whole log.
-- uses: accepted_records
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status
FROM accepted_records
