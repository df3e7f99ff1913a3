-- The records that can be stored as orders.
-- uses: decoded_records
SELECT * FROM decoded_records WHERE reason IS NULL
