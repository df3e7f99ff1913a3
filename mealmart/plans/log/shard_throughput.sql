-- Each shard's load per hour.
WITH timed AS (
    SELECT *, date_trunc('hour', arrival_ts) AS arrival_hour,
           count(*) OVER (PARTITION BY shard_id, date_trunc('second', arrival_ts)) AS in_second,
           count(*) OVER (PARTITION BY date_trunc('hour', arrival_ts)) AS in_hour
    FROM order_records
)
SELECT shard_id, arrival_hour, count(*) AS record_count,
       count(DISTINCT partition_key) AS key_count,
       sum(octet_length(payload))::BIGINT AS payload_bytes,
       max(octet_length(payload)) AS largest_payload,
       max(in_second) AS peak_per_second, count(*) / max(in_hour) AS hour_share
FROM timed
GROUP BY shard_id, arrival_hour
