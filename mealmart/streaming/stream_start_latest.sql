-- The fact table of an ingest that never saw the backlog.
-- uses: valid_records
WITH judged AS (
    SELECT *,
           max(order_date) OVER (
               ORDER BY time_bucket(INTERVAL 5 SECOND, arrival_ts)
               RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 SECOND PRECEDING
           ) - INTERVAL 10 MINUTE AS cutoff_ts
    FROM valid_records
    WHERE arrival_ts >= TIMESTAMP '2024-09-14 01:09:00'
)
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status, arrival_ts
FROM judged
WHERE coalesce(order_date > cutoff_ts, true)
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
