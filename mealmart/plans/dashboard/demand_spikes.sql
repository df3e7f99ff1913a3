-- The hours far from the median of the same hour in the four weeks before.
WITH hourly AS (
    SELECT date_trunc('hour', order_date) AS hour_start, count(*) AS orders
    FROM fact_orders
    GROUP BY ALL
),
expected AS (
    SELECT hour_start + to_weeks(weeks_on) AS hour_start, median(orders) AS expected_count
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS weeks_on FROM hourly)
    GROUP BY 1
    HAVING count(*) = 4
)
SELECT hour_start, coalesce(orders, 0) AS order_count, expected_count,
       if(order_count > expected_count, 'spike', 'dip') AS direction
FROM expected LEFT JOIN hourly USING (hour_start)
WHERE hour_start <= (SELECT max(order_date) FROM fact_orders)
  AND abs(order_count - expected_count) > greatest(expected_count / 4, 3 * sqrt(expected_count))
