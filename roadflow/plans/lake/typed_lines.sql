-- Each line with the ten fields that the fixed schema reads from it.
-- uses: lake_lines
WITH parsed AS (
    SELECT *,
           if(json_valid(payload), payload, NULL) AS doc,
           list_transform(['vehicle_count', 'average_speed', 'occupancy_rate'], lambda k:
               if(json_type(doc, k) IN ('UBIGINT', 'BIGINT', 'DOUBLE'), doc ->> k, NULL)::DOUBLE) AS sent
    FROM lake_lines
)
SELECT * EXCLUDE (payload, doc, sent),
       doc ->> 'sensor_id' AS sensor_id,
       doc ->> 'road_id' AS road_id,
       doc ->> 'road_type' AS road_type,
       doc ->> 'zone' AS zone,
       doc ->> 'lane' AS lane,
       try_cast(trunc(sent[1]) AS INTEGER) AS vehicle_count,
       sent[2] AS average_speed,
       sent[3] AS occupancy_rate,
       doc ->> 'event_time' AS event_time,
       try_cast(if(json_type(doc, 'timestamp') LIKE '%BIGINT', doc ->> 'timestamp', NULL) AS BIGINT)
           AS timestamp
FROM parsed
