-- uses: prepare_readings
SELECT sensor_id, event_timestamp, reading_id, road_id, road_type, zone, lane, vehicle_count,
       average_speed, occupancy_rate, date, hour_of_day, congestion_level, is_congested,
       count(*) OVER (PARTITION BY sensor_id, event_timestamp) AS copies
FROM prepare_readings
WHERE event_timestamp IS NOT NULL AND sensor_id <> '' AND road_id <> ''
QUALIFY row_number() OVER (PARTITION BY sensor_id, event_timestamp ORDER BY reading_id DESC) = 1
