-- All columns but the time of processing.
-- uses: verdicts
SELECT message_id, sensor_id, road_id, road_type, zone, lane, vehicle_count, average_speed,
       occupancy_rate, event_time, timestamp,
       event_time[1:4]::INTEGER AS year,
       event_time[6:7]::INTEGER AS month,
       event_time[9:10]::INTEGER AS day,
       ('0' || event_time[12:13])::INTEGER AS hour
FROM verdicts
WHERE is_valid
