-- Every record's ten order columns.
-- uses: decoded_records
SELECT shard_id, sequence_number,
       order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status
FROM decoded_records
