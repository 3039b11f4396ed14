-- uses: verdicts
SELECT sensor_id, event_timestamp, road_id, average_speed, occupancy_rate, congestion_level,
       count(*) OVER (PARTITION BY sensor_id) AS messages,
       max(broker_time) OVER (PARTITION BY sensor_id) AS last_heard,
       last_heard < max(broker_time) OVER () - INTERVAL 45 MINUTES AS is_silent
FROM verdicts
WHERE is_valid
QUALIFY row_number() OVER (
    PARTITION BY sensor_id ORDER BY event_timestamp DESC, broker_time DESC, message_id DESC) = 1
