-- One row per customer id.
SELECT DISTINCT ON (customer_id) * FROM dim_customers WHERE customer_id IS NOT NULL ORDER BY ALL
