-- Each order's first record, and how the order was resent.
-- uses: first_records, valid_records
WITH resends AS (
    SELECT order_id, count(*) AS record_count,
           count(DISTINCT (customer_id, restaurant_id, rider_id, order_date, delivery_time,
                           order_value, delivery_fee, tip_amount, order_status)) AS version_count,
           min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
    FROM valid_records
    GROUP BY ALL
)
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status,
       record_count, version_count, first_arrival, last_arrival
FROM first_records JOIN resends USING (order_id)
