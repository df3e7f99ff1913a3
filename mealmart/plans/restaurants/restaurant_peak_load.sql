-- Each restaurant's daily peak of open orders.
WITH timed AS (
    SELECT restaurant_id, order_date, order_date + to_minutes(delivery_time) AS finish
    FROM fact_orders
    WHERE delivery_time > 0
),
starts AS (SELECT restaurant_id, order_date, count(*) AS started FROM timed GROUP BY ALL),
loads AS (
    SELECT s.restaurant_id, s.order_date, s.started, count(*) AS open_orders
    FROM starts s JOIN timed t
      ON t.restaurant_id = s.restaurant_id
     AND t.order_date <= s.order_date AND s.order_date < t.finish
    GROUP BY ALL
)
SELECT restaurant_id, order_date::DATE AS order_day, sum(started)::BIGINT AS order_count,
       max(open_orders) AS peak_load,
       first(order_date ORDER BY open_orders DESC, order_date) AS peak_ts
FROM loads
GROUP BY restaurant_id, order_day
