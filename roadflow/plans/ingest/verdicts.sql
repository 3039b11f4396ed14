-- Each payload, prepared like a reading, with both verdicts and its lake folder.
-- uses: prepare_readings(readings = coerced_payloads) as prepared_payloads
SELECT *,
       CASE WHEN status <> 'object' THEN 'decode'
            WHEN coalesce(sensor_id, '') = '' THEN 'sensor_id'
            WHEN coalesce(road_id, '') = '' THEN 'road_id'
            WHEN road_type IN ('autoroute', 'boulevard', 'avenue', 'rue') IS NOT TRUE THEN 'road_type'
            WHEN coalesce(zone, '') = '' THEN 'zone'
            WHEN (vehicle_count BETWEEN 0 AND 500) IS NOT TRUE THEN 'vehicle_count'
            WHEN (average_speed BETWEEN 0 AND 200) IS NOT TRUE THEN 'average_speed'
            WHEN (occupancy_rate BETWEEN 0 AND 100) IS NOT TRUE THEN 'occupancy_rate'
            WHEN event_timestamp IS NULL THEN 'event_time'
            WHEN timestamp IS NULL THEN 'timestamp' END AS strict_reason,
       CASE WHEN status <> 'object' THEN 'decode'
            WHEN NOT list_has_all(json_keys(doc), ['sensor_id', 'road_id', 'vehicle_count',
                                  'average_speed', 'occupancy_rate', 'event_time']) THEN 'missing_key'
            WHEN NOT list_has_all(['UBIGINT', 'BIGINT', 'DOUBLE', 'BOOLEAN'],
                                  json_type(doc, ['vehicle_count', 'average_speed', 'occupancy_rate']))
                THEN 'not_number'
            WHEN NOT (sent[1] BETWEEN 0 AND 1000 AND sent[2] BETWEEN 0 AND 300
                      AND sent[3] BETWEEN 0 AND 100) THEN 'out_of_range'
            WHEN event_timestamp IS NULL THEN 'event_time' END AS storage_reason,
       CASE WHEN event_timestamp IS NULL OR json_type(doc, 'zone') <> 'VARCHAR'
            THEN '_error/unknown_date/'
            ELSE format('year={}/month={}/day={}/zone={}/', event_time[1:4], event_time[6:7],
                        event_time[9:10], coalesce(translate(zone, '/ ', '__'), 'unknown'))
       END AS folder,
       strict_reason IS NULL AS is_valid,
       storage_reason IS NULL AND folder LIKE 'year=%' AS lands
FROM prepared_payloads
