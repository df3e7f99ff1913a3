-- The customer dimension after its export is merged in.
-- uses: current_customers, exported_customers
WITH latest AS (
    SELECT DISTINCT ON (customer_id) * EXCLUDE (file_name, line_no) FROM exported_customers
    ORDER BY file_name DESC, line_no DESC
),
unchanged AS (SELECT * FROM latest INTERSECT SELECT * FROM current_customers)
SELECT *,
       CASE WHEN customer_id IN (SELECT customer_id FROM unchanged) THEN 'unchanged'
            WHEN customer_id IN (SELECT customer_id FROM current_customers) THEN 'updated'
            ELSE 'inserted' END AS merge_action
FROM latest
UNION ALL
SELECT *, 'absent' FROM current_customers ANTI JOIN latest USING (customer_id)
