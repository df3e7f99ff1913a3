-- What the fact table holds of each logged order.
-- uses: first_records
WITH compared AS (
    SELECT l.order_id, l.arrival_ts, count(f.order_id) AS fact_rows,
           min(concat_ws(
               ',',
               if(l.customer_id IS DISTINCT FROM f.customer_id, 'customer_id', NULL),
               if(l.restaurant_id IS DISTINCT FROM f.restaurant_id, 'restaurant_id', NULL),
               if(l.rider_id IS DISTINCT FROM f.rider_id, 'rider_id', NULL),
               if(l.order_date IS DISTINCT FROM f.order_date, 'order_date', NULL),
               if(l.delivery_time IS DISTINCT FROM f.delivery_time, 'delivery_time', NULL),
               if(l.order_value IS DISTINCT FROM f.order_value, 'order_value', NULL),
               if(l.delivery_fee IS DISTINCT FROM f.delivery_fee, 'delivery_fee', NULL),
               if(l.tip_amount IS DISTINCT FROM f.tip_amount, 'tip_amount', NULL),
               if(l.order_status IS DISTINCT FROM f.order_status, 'order_status', NULL)
           )) AS differences
    FROM first_records l LEFT JOIN fact_orders f ON l.order_id = f.order_id
    GROUP BY ALL
)
SELECT order_id, arrival_ts, fact_rows,
       CASE WHEN fact_rows = 0 AND arrival_ts >= TIMESTAMP '2024-09-01' THEN 'pending'
            WHEN fact_rows = 0 THEN 'lost'
            WHEN fact_rows > 1 THEN 'repeated'
            WHEN differences <> '' THEN 'different'
            ELSE 'matched' END AS verdict,
       if(verdict = 'different', differences, NULL) AS differing_columns
FROM compared
