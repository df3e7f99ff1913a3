-- The records that the ingest drops as late.
-- uses: judged_records
SELECT shard_id, sequence_number, arrival_ts, order_id, order_date,
       newest_earlier - INTERVAL 10 MINUTE AS cutoff_ts
FROM judged_records
WHERE is_late
