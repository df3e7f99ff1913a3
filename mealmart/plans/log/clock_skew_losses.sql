-- The orders dated ahead of their arrival, and the punctual records that each made late.
-- uses: judged_records
WITH setters AS (
    SELECT * FROM judged_records QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_date)
)
SELECT s.order_id, s.shard_id, s.sequence_number, s.arrival_ts, s.order_date,
       count(*) AS records_dropped
FROM judged_records victim JOIN setters s ON s.order_date = victim.newest_earlier
WHERE victim.is_late AND victim.order_date > victim.arrival_ts - INTERVAL 10 MINUTE
GROUP BY ALL
