-- Each restaurant's cuisine.
SELECT restaurant_id, min(cuisine_type) AS cuisine FROM dim_restaurants GROUP BY ALL
