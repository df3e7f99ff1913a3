-- Each shard's first two pages of 100 records.
-- uses: replay_from_timestamp
WITH paged AS (
    SELECT *,
           ((row_number() OVER (PARTITION BY shard_id ORDER BY sequence_number) + 99) // 100)::INT
               AS page_no
    FROM replay_from_timestamp
)
SELECT *, max(sequence_number) OVER (PARTITION BY shard_id, page_no) AS next_cursor
FROM paged
WHERE page_no <= 2
