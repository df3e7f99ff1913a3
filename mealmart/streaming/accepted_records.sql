-- Each order's first record that is neither invalid nor late.
-- uses: judged_records
SELECT * FROM judged_records
WHERE NOT is_late
QUALIFY arrival_no = min(arrival_no) OVER (PARTITION BY order_id)
