-- What each allowed lateness would lose.
-- uses: judged_records
WITH settings (allowed_minutes) AS (VALUES (1), (10), (60), (1440), (43200)),
per_order AS (
    SELECT allowed_minutes, order_id, count(*) AS records,
           count(*) FILTER (order_date <= newest_earlier - to_minutes(allowed_minutes)) AS late
    FROM (SELECT *, unnest([1, 10, 60, 1440, 43200]) AS allowed_minutes FROM judged_records)
    GROUP BY allowed_minutes, order_id
)
SELECT allowed_minutes, coalesce(sum(late), 0)::BIGINT AS late_records,
       count(*) FILTER (late = records) AS lost_orders,
       count(*) FILTER (late < records) AS kept_orders
FROM settings LEFT JOIN per_order USING (allowed_minutes)
GROUP BY ALL
