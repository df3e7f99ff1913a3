-- The orders that only invalid records carry.
-- uses: decoded_records, valid_records
WITH candidates AS (
    SELECT * REPLACE (
               coalesce(order_id, try_cast(regexp_extract(partition_key, '^-?\d+$') AS BIGINT))
                   AS order_id,
               if(length(order_status) <= 50, order_status, NULL) AS order_status
           ),
           decoded_records.order_id IS NULL AS id_from_key
    FROM decoded_records
    WHERE reason NOT IN ('empty', 'not_object')
)
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status,
       shard_id, sequence_number, id_from_key
FROM candidates ANTI JOIN valid_records USING (order_id)
WHERE order_id IS NOT NULL
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
