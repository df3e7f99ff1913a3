-- The fates of each hour's records.
-- uses: decoded_records, judged_records, accepted_records
SELECT date_trunc('hour', d.arrival_ts) AS arrival_hour, count(*) AS record_count,
       count(d.reason) AS quarantined,
       count(*) FILTER (j.is_late) AS late,
       count(*) FILTER (NOT j.is_late AND a.order_id IS NULL) AS repeated,
       count(a.order_id) AS appended
FROM decoded_records d
LEFT JOIN judged_records j USING (arrival_no)
LEFT JOIN accepted_records a USING (arrival_no)
GROUP BY ALL
