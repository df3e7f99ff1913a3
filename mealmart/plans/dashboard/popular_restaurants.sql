-- The ten most ordered restaurants.
-- uses: current_restaurants
SELECT (row_number() OVER (ORDER BY count(*) DESC, restaurant_id))::INT AS popularity_rank,
       restaurant_id, restaurant_name, cuisine_type,
       count(*) AS order_count, count(DISTINCT customer_id) AS customer_count
FROM fact_orders LEFT JOIN current_restaurants USING (restaurant_id)
WHERE restaurant_id IS NOT NULL
GROUP BY restaurant_id, restaurant_name, cuisine_type
QUALIFY popularity_rank <= 10
