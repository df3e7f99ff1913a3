-- Each rider's vehicle type.
SELECT rider_id, min(rider_vehicle_type) AS vehicle FROM dim_riders GROUP BY ALL
