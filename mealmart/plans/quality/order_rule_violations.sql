-- Each day's nulls and broken rules per checked column.
WITH checks AS (
    SELECT order_date::DATE AS order_day,
           unnest(['delivery_time', 'order_value', 'delivery_fee', 'tip_amount', 'order_status'])
               AS column_name,
           unnest([
               delivery_time BETWEEN 20 AND 80,
               order_value BETWEEN 100 AND 10000,
               delivery_fee BETWEEN 10 AND 100,
               tip_amount BETWEEN 0 AND 100,
               order_status IN ('Delivered', 'Cancelled', 'On the way', 'Processing')
           ]) AS holds
    FROM fact_orders
)
SELECT order_day, column_name, count(*) AS order_count,
       count(*) FILTER (holds IS NULL) AS null_count, count(*) FILTER (NOT holds) AS violation_count
FROM checks
GROUP BY ALL
