-- uses: verdicts, dedup_readings
WITH source AS (
    SELECT sensor_id, event_timestamp,
           struct_pack(road_id, road_type, zone, lane, vehicle_count, average_speed, occupancy_rate) AS sent
    FROM verdicts
    WHERE is_valid
    QUALIFY row_number() OVER (
        PARTITION BY sensor_id, event_timestamp ORDER BY broker_time DESC, message_id DESC) = 1
), target AS (
    SELECT sensor_id, event_timestamp,
           struct_pack(road_id, road_type, zone, lane, vehicle_count, average_speed, occupancy_rate) AS held
    FROM dedup_readings
)
SELECT sensor_id, event_timestamp, unnest(coalesce(sent, held)),
       CASE WHEN held IS NULL THEN 'inserted'
            WHEN sent IS NULL THEN 'kept'
            WHEN sent IS NOT DISTINCT FROM held THEN 'unchanged'
            ELSE 'updated' END AS action
FROM source FULL JOIN target USING (sensor_id, event_timestamp)
