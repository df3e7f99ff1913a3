-- One row per rider id.
SELECT DISTINCT ON (rider_id) * FROM dim_riders WHERE rider_id IS NOT NULL ORDER BY ALL
