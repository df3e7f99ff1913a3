-- The records from the start time on, by the run that exports them.
WITH counting AS (
    SELECT *, arrival_ts < TIMESTAMP '2024-09-21' AS is_early
    FROM order_records WHERE arrival_ts >= TIMESTAMP '2024-09-14 01:09:00'
),
exported AS (
    SELECT *, if(is_early, 1, 2) AS run_no FROM counting
    QUALIFY is_early OR coalesce(
        sequence_number > max(sequence_number) FILTER (is_early) OVER (PARTITION BY shard_id), true)
)
SELECT shard_id, sequence_number, partition_key, arrival_ts, payload, run_no,
       max(sequence_number) OVER (PARTITION BY shard_id, run_no) AS saved_cursor
FROM exported
