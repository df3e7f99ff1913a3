-- The three most ordered restaurants of each sliding hour.
-- uses: first_records
WITH windowed AS (
    SELECT time_bucket(INTERVAL 15 MINUTE, order_date) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           restaurant_id
    FROM first_records
    WHERE order_date IS NOT NULL AND restaurant_id IS NOT NULL
)
SELECT window_start, (row_number() OVER chart)::INT AS trend_rank, restaurant_id,
       count(*) AS order_count
FROM windowed
GROUP BY window_start, restaurant_id
WINDOW chart AS (PARTITION BY window_start ORDER BY count(*) DESC, restaurant_id)
QUALIFY trend_rank <= 3
