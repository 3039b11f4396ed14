-- uses: decoded_payloads
WITH members AS (
    SELECT broker_time, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM decoded_payloads, json_each(doc) AS member
)
SELECT field_name, json_type,
       count(*) AS messages,
       count(*) / (SELECT count(doc) FROM decoded_payloads) AS share,
       min(broker_time) AS first_seen,
       max(broker_time) AS last_seen,
       CASE json_type
           WHEN 'string'
               THEN field_name IN ('sensor_id', 'road_id', 'road_type', 'zone', 'lane', 'event_time')
           WHEN 'number'
               THEN field_name IN ('vehicle_count', 'average_speed', 'occupancy_rate', 'timestamp')
           ELSE false END AS is_expected
FROM members
GROUP BY field_name, json_type
