-- The orders that were still open 80 minutes after their first record.
-- uses: first_records, valid_records
WITH watched AS (
    SELECT order_id, restaurant_id, arrival_ts + INTERVAL 80 MINUTE AS deadline_ts
    FROM first_records
    WHERE order_status IN ('Processing', 'On the way')
)
SELECT w.order_id, w.restaurant_id, w.deadline_ts,
       last(v.order_status ORDER BY v.arrival_no) AS last_status
FROM watched w JOIN valid_records v ON v.order_id = w.order_id AND v.arrival_ts <= w.deadline_ts
WHERE w.deadline_ts < (SELECT max(arrival_ts) FROM valid_records)
GROUP BY w.order_id, w.restaurant_id, w.deadline_ts
HAVING count(*) FILTER (v.order_status IN ('Delivered', 'Cancelled')) = 0
