-- The orders that the warehouse table can hold.
SELECT * FROM fact_orders WHERE order_id IS NOT NULL AND coalesce(length(order_status), 0) <= 50
