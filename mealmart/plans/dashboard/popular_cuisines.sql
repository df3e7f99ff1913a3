-- The cuisines ranked by orders.
-- uses: cuisines
SELECT (row_number() OVER (ORDER BY count(*) DESC, cuisine))::INT AS popularity_rank, cuisine,
       count(*) AS order_count, count(*) / sum(count(*)) OVER () AS order_share,
       count(DISTINCT customer_id) AS customer_count
FROM fact_orders LEFT JOIN cuisines USING (restaurant_id)
GROUP BY cuisine
