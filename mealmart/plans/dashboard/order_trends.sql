-- Order totals by status at four grains of time.
SELECT grain, date_trunc(grain, order_date)::TIMESTAMP AS period_start, order_status,
       count(*) AS order_count,
       sum(order_value)::DECIMAL(18, 2) AS total_value,
       sum(delivery_fee)::DECIMAL(18, 2) AS total_fees,
       sum(tip_amount)::DECIMAL(18, 2) AS total_tips
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM fact_orders)
GROUP BY ALL
