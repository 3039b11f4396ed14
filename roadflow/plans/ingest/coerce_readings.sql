-- uses: coerced_payloads
SELECT message_id, sensor_id, road_id, road_type, zone, lane, vehicle_count, average_speed,
       occupancy_rate, event_time, timestamp
FROM coerced_payloads
WHERE status = 'object'
