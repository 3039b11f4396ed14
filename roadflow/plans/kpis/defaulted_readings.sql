-- The readings with what a zone snapshot assumes for missing values.
SELECT * REPLACE (
    coalesce(zone, 'Unknown') AS zone,
    coalesce(road_id, '') AS road_id,
    coalesce(road_type, 'rue') AS road_type,
    coalesce(vehicle_count, 0) AS vehicle_count,
    if(isfinite(average_speed), average_speed, 0) AS average_speed,
    if(isfinite(occupancy_rate), occupancy_rate, 0) AS occupancy_rate)
FROM lake_readings
