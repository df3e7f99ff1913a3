-- The records from the default start time on.
SELECT shard_id, sequence_number, partition_key, arrival_ts, payload
FROM order_records
WHERE arrival_ts >= TIMESTAMP '2024-09-14 01:09:00'
