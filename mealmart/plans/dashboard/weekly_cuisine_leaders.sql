-- Each cuisine's weekly top three, with their places the week before.
-- uses: cuisines
WITH weekly AS (
    SELECT date_trunc('week', order_date)::DATE AS week_start, cuisine, restaurant_id,
           count(*) AS order_count
    FROM fact_orders LEFT JOIN cuisines USING (restaurant_id)
    WHERE order_date IS NOT NULL AND restaurant_id IS NOT NULL
    GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER chart)::INT AS week_rank
    FROM weekly
    WINDOW chart AS (PARTITION BY week_start, cuisine ORDER BY order_count DESC, restaurant_id)
)
SELECT r.week_start, r.cuisine, r.week_rank, r.restaurant_id, r.order_count,
       p.week_rank AS previous_rank
FROM ranked r
LEFT JOIN ranked p ON p.restaurant_id = r.restaurant_id AND p.week_start = r.week_start - 7
WHERE r.week_rank <= 3
