-- All columns but the payload, whose spelling is free.
-- uses: prepare_readings
SELECT 10 AS key_count, sensor_id, road_id, road_type, zone, lane, vehicle_count, average_speed,
       occupancy_rate, event_time, timestamp
FROM prepare_readings
