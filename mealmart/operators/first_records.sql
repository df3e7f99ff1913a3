-- Each order's first valid record.
-- uses: valid_records
SELECT * FROM valid_records QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
