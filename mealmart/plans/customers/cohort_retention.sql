-- Each registration month's active customers, month by month.
WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(registration_date))::DATE AS cohort_month
    FROM dim_customers
    WHERE customer_id IS NOT NULL AND registration_date IS NOT NULL
    GROUP BY ALL
),
sized AS (SELECT *, count(*) OVER (PARTITION BY cohort_month) AS cohort_size FROM cohorts)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM fact_orders JOIN sized USING (customer_id)
WHERE order_date IS NOT NULL
GROUP BY cohort_month, months_since, cohort_size
