-- The fact table with each logged order's last record merged in.
-- uses: last_records
SELECT *, 'kept' AS merge_action FROM fact_orders ANTI JOIN last_records USING (order_id)
UNION ALL
SELECT order_id, customer_id, restaurant_id, rider_id, order_date, delivery_time,
       order_value, delivery_fee, tip_amount, order_status,
       if(order_id IN (SELECT order_id FROM fact_orders), 'updated', 'inserted')
FROM last_records
