-- Each order's last valid record.
-- uses: valid_records
SELECT * FROM valid_records QUALIFY arrival_no = max(arrival_no) OVER (PARTITION BY order_id)
