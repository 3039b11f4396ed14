-- uses: dedup_readings
WITH checked AS (
    SELECT r.sensor_id, r.event_timestamp, r.road_id, r.lane,
           CASE WHEN NOT EXISTS (FROM sensor_installs AS s WHERE s.sensor_id = r.sensor_id)
                    THEN 'unknown_sensor'
                WHEN i.install_id IS NULL THEN 'not_installed'
                WHEN i.road_id <> r.road_id THEN 'wrong_road'
                WHEN i.lane <> r.lane THEN 'wrong_lane' END AS problem,
           i.install_id, i.road_id AS registered_road_id, i.lane AS registered_lane
    FROM dedup_readings AS r
    LEFT JOIN sensor_installs AS i
        ON i.sensor_id = r.sensor_id
        AND i.installed_at <= r.event_timestamp
        AND coalesce(i.removed_at, 'infinity') > r.event_timestamp
    QUALIFY row_number() OVER (
        PARTITION BY r.sensor_id, r.event_timestamp ORDER BY i.installed_at DESC, i.install_id DESC) = 1
)
SELECT * FROM checked WHERE problem IS NOT NULL
