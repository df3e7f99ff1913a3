-- The fact table after the restart drill, with the run that stored each order.
-- uses: accepted_records
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status,
       if(arrival_ts < TIMESTAMP '2024-09-10 19:30:00', 1, 2) AS run_no
FROM accepted_records
