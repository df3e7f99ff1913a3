-- Deliveries by the region and town of the customer's address.
WITH addresses AS (
    SELECT customer_id,
           [trim(piece, ' ') FOR piece IN string_split(min(customer_address), ',')] AS pieces
    FROM dim_customers
    GROUP BY customer_id
),
homes AS (
    SELECT customer_id, upper(pieces[-1][:2]) AS region_code, upper(pieces[-2]) AS town
    FROM addresses
    WHERE len(pieces) >= 3 AND regexp_full_match(pieces[-1], '[A-Za-z]{2} \d{5}')
)
SELECT region_code, town, count(*) AS deliveries, count(DISTINCT customer_id) AS customer_count,
       sum(order_value)::DECIMAL(18, 2) AS revenue, avg(delivery_time) AS mean_delivery_time
FROM fact_orders LEFT JOIN homes USING (customer_id)
WHERE order_status = 'Delivered'
GROUP BY ALL
