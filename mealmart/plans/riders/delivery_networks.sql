-- Each restaurant's and rider's network: the smallest restaurant that links lead to.
WITH RECURSIVE links AS (
    SELECT DISTINCT restaurant_id, rider_id FROM fact_orders
    WHERE order_status = 'Delivered' AND restaurant_id IS NOT NULL AND rider_id IS NOT NULL
),
steps AS (
    SELECT restaurant_id AS one, min(restaurant_id) OVER (PARTITION BY rider_id) AS other FROM links
),
reached (restaurant_id, origin) AS (
    SELECT one, one FROM steps GROUP BY one HAVING min(other) = one
    UNION
    SELECT other, origin
    FROM reached JOIN (SELECT one, other FROM steps UNION SELECT other, one FROM steps)
      ON one = restaurant_id
),
networks AS (SELECT restaurant_id, min(origin) AS network_id FROM reached GROUP BY ALL),
members (member_kind, member_id, network_id) AS (
    SELECT 'restaurant', restaurant_id, network_id FROM networks
    UNION SELECT 'rider', rider_id, network_id FROM links JOIN networks USING (restaurant_id)
)
SELECT *, count(*) FILTER (member_kind = 'restaurant') OVER network AS restaurant_count,
       count(*) FILTER (member_kind = 'rider') OVER network AS rider_count
FROM members
WINDOW network AS (PARTITION BY network_id)
