-- Each restaurant's five closest others by shared customers.
WITH visits AS (
    SELECT customer_id, restaurant_id, count(*) OVER (PARTITION BY restaurant_id) AS size
    FROM fact_orders
    WHERE customer_id IS NOT NULL AND restaurant_id IS NOT NULL
    GROUP BY customer_id, restaurant_id
),
pairs AS (
    SELECT a.restaurant_id, b.restaurant_id AS other_restaurant_id, count(*) AS shared_customers,
           count(*) / (min(a.size + b.size) - count(*)) AS overlap_share
    FROM visits a JOIN visits b
      ON a.customer_id = b.customer_id AND a.restaurant_id <> b.restaurant_id
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT restaurant_id, (row_number() OVER ranking)::INT AS affinity_rank, other_restaurant_id,
       shared_customers, overlap_share
FROM pairs
WINDOW ranking AS (PARTITION BY restaurant_id ORDER BY overlap_share DESC, other_restaurant_id)
QUALIFY affinity_rank <= 5
