-- Each rider's shifts, and the share of each that was not spent waiting.
-- uses: rider_trips
WITH waits AS (
    SELECT rider_id, starts, max(ends) AS finish, count(*) AS trips,
           epoch_us(starts) - epoch_us(max(max(ends)) OVER (
               PARTITION BY rider_id ORDER BY starts
               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           )) AS waited
    FROM rider_trips
    GROUP BY rider_id, starts
),
numbered AS (
    SELECT *,
           count(*) FILTER (waited > 3600e6) OVER (PARTITION BY rider_id ORDER BY starts) AS shift
    FROM waits
)
SELECT rider_id, min(starts) AS shift_start, max(finish) AS shift_end,
       sum(trips)::BIGINT AS deliveries,
       1 - coalesce(sum(waited) FILTER (waited BETWEEN 0 AND 3600e6), 0)
           / (epoch_us(max(finish)) - epoch_us(min(starts))) AS busy_share
FROM numbered
GROUP BY rider_id, shift
