-- uses: verdicts
WITH flagged AS (
    SELECT *,
           road_type IN ('autoroute', 'boulevard', 'avenue', 'rue') IS NOT TRUE AS road_type_repaired,
           coalesce(zone, '') = '' AS zone_repaired
    FROM verdicts
    WHERE NOT is_valid AND event_timestamp IS NOT NULL
), repaired AS (
    SELECT message_id, sensor_id, road_id,
           if(road_type_repaired, roads.road_type, flagged.road_type) AS road_type,
           if(zone_repaired, roads.zone, flagged.zone) AS zone,
           lane, vehicle_count, average_speed, occupancy_rate, event_time, timestamp,
           road_type_repaired, zone_repaired
    FROM flagged JOIN roads USING (road_id)
)
SELECT *
FROM repaired
WHERE sensor_id <> '' AND road_id <> '' AND zone <> '' AND timestamp IS NOT NULL
  AND road_type IN ('autoroute', 'boulevard', 'avenue', 'rue')
  AND vehicle_count BETWEEN 0 AND 500
  AND average_speed BETWEEN 0 AND 200
  AND occupancy_rate BETWEEN 0 AND 100
