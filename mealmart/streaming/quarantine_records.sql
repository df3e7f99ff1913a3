-- The invalid records with their reasons.
-- uses: decoded_records
SELECT shard_id, sequence_number, partition_key, arrival_ts, payload, reason
FROM decoded_records
WHERE reason IS NOT NULL
