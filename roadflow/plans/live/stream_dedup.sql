-- uses: verdicts
SELECT DISTINCT sensor_id, road_id, road_type, zone, lane, vehicle_count, average_speed,
       occupancy_rate, event_time, timestamp
FROM verdicts
WHERE is_valid
