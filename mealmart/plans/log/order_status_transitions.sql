-- The changes of status between an order's consecutive records.
-- uses: valid_records
WITH steps AS (
    SELECT lag(order_status) OVER life AS from_status, order_status AS to_status,
           (epoch_us(arrival_ts) - epoch_us(lag(arrival_ts) OVER life)) / 1e6 AS seconds
    FROM valid_records
    WINDOW life AS (PARTITION BY order_id ORDER BY arrival_no)
)
SELECT from_status, to_status, count(*) AS transitions,
       avg(seconds) AS mean_seconds, max(seconds) AS max_seconds
FROM steps
WHERE seconds IS NOT NULL AND from_status IS DISTINCT FROM to_status
GROUP BY ALL
