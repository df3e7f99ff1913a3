-- The records that follow more than ten minutes of silence from their order.
-- uses: valid_records
SELECT shard_id, sequence_number, arrival_ts,
       order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status
FROM valid_records
QUALIFY coalesce(
    arrival_ts > lag(arrival_ts) OVER (PARTITION BY order_id ORDER BY arrival_no)
                 + INTERVAL 10 MINUTE,
    true
)
