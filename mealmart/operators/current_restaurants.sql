-- One row per restaurant id.
SELECT DISTINCT ON (restaurant_id) * FROM dim_restaurants
WHERE restaurant_id IS NOT NULL
ORDER BY ALL
