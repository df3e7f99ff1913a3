-- The pairs of orders that one rider had open at once.
-- uses: rider_trips
SELECT a.rider_id, a.order_id, b.order_id AS other_order_id,
       max(epoch_us(least(a.ends, b.ends)) - epoch_us(greatest(a.starts, b.starts))) / 1e6
           AS overlap_seconds
FROM rider_trips a JOIN rider_trips b
  ON a.rider_id = b.rider_id AND a.order_id < b.order_id AND a.starts < b.ends AND b.starts < a.ends
GROUP BY ALL
