-- Each order's time from its first pickup record to its first drop-off record.
-- uses: valid_records
SELECT order_id,
       first(rider_id ORDER BY arrival_no) FILTER (order_status = 'Delivered') AS rider_id,
       min(arrival_ts) FILTER (order_status = 'On the way') AS pickup_ts,
       min(arrival_ts) FILTER (order_status = 'Delivered') AS dropoff_ts,
       (epoch_us(dropoff_ts) - epoch_us(pickup_ts)) / 1e6 AS road_seconds
FROM valid_records
GROUP BY order_id
HAVING road_seconds BETWEEN 0 AND 7200
