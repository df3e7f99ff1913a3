-- Each cuisine's daily orders against the days before.
-- uses: cuisines
WITH daily AS (
    SELECT cuisine, order_date::DATE AS order_day, count(*) AS order_count
    FROM fact_orders LEFT JOIN cuisines USING (restaurant_id)
    GROUP BY ALL
)
SELECT d.cuisine, d.order_day, d.order_count,
       sum(e.order_count) FILTER (e.order_day > d.order_day - 7) / 7 AS mean_7_days,
       d.order_count / sum(e.order_count) FILTER (e.order_day = d.order_day - 7) AS week_ratio,
       (sum(e.order_count) FILTER (e.order_day >= date_trunc('month', d.order_day)))::BIGINT
           AS month_to_date
FROM daily d JOIN daily e ON e.cuisine IS NOT DISTINCT FROM d.cuisine AND e.order_day <= d.order_day
GROUP BY d.cuisine, d.order_day, d.order_count
