-- The orders with a wrong partition key or several shards, among the records of both senders.
-- uses: all_records as order_records, valid_records
SELECT order_id, count(*) AS record_count,
       count(*) FILTER (partition_key <> order_id::VARCHAR) AS wrong_key_records,
       count(DISTINCT partition_key) AS key_count, count(DISTINCT shard_id) AS shard_count,
       array_to_string(list_sort(list(DISTINCT shard_id)), ',') AS shard_ids,
       min(arrival_ts) AS first_arrival, max(arrival_ts) AS last_arrival
FROM valid_records
GROUP BY order_id
HAVING wrong_key_records > 0 OR shard_count > 1
