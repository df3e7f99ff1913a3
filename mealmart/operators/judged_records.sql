-- The valid records with the newest order date of earlier slots, and whether that makes them late.
-- uses: valid_records
SELECT *,
       max(order_date) OVER (
           ORDER BY time_bucket(INTERVAL 5 SECOND, arrival_ts)
           RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 5 SECOND PRECEDING
       ) AS newest_earlier,
       coalesce(order_date <= newest_earlier - INTERVAL 10 MINUTE, false) AS is_late
FROM valid_records
