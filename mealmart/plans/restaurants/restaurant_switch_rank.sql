-- Each restaurant's PageRank over customers' switches, after fifteen iterations.
WITH RECURSIVE visits AS (
    SELECT restaurant_id,
           lag(restaurant_id) OVER (PARTITION BY customer_id ORDER BY order_date, restaurant_id)
               AS previous_id
    FROM (SELECT DISTINCT customer_id, order_date, restaurant_id FROM fact_orders)
    WHERE COLUMNS(*) IS NOT NULL
),
switches AS (
    SELECT previous_id AS source, restaurant_id AS target,
           1 / count(*) OVER (PARTITION BY previous_id) AS share
    FROM visits
    WHERE previous_id <> restaurant_id
),
nodes AS (SELECT restaurant_id, count(*) OVER () AS n FROM visits GROUP BY restaurant_id),
scores (iteration, restaurant_id, score) AS (
    SELECT 0, restaurant_id, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, restaurant_id, 0.15 / n + 0.85 * (coalesce(received, 0) + (
               SELECT coalesce(sum(score), 0) FROM scores
               WHERE restaurant_id NOT IN (SELECT source FROM switches)
           ) / n)
    FROM scores
    JOIN nodes USING (restaurant_id)
    LEFT JOIN (
        SELECT target AS restaurant_id, sum(score * share) AS received
        FROM switches JOIN scores ON scores.restaurant_id = source
        GROUP BY target
    ) USING (restaurant_id)
    WHERE iteration < 15
)
SELECT restaurant_id, (SELECT count(*) FROM switches WHERE target = restaurant_id) AS switches_in,
       score
FROM scores
WHERE iteration = 15
