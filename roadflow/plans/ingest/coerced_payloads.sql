-- Each payload with its ten converted fields.
-- uses: decoded_payloads
WITH numbers AS (
    SELECT *,
           list_transform(['vehicle_count', 'timestamp'], lambda k: CASE json_type(doc, k)
               WHEN 'BOOLEAN' THEN (doc ->> k)::BOOLEAN::BIGINT
               WHEN 'DOUBLE' THEN try_cast(trunc((doc ->> k)::DOUBLE) AS BIGINT)
               ELSE try_cast(regexp_extract(doc ->> k, '^ *([+-]?\d+) *$', 1) AS BIGINT) END) AS whole,
           list_transform(['vehicle_count', 'average_speed', 'occupancy_rate'], lambda k: CASE
               WHEN json_type(doc, k) = 'BOOLEAN' THEN (doc ->> k)::BOOLEAN::DOUBLE
               ELSE try_cast(regexp_extract(
                   doc ->> k, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) END) AS sent
    FROM decoded_payloads
)
SELECT * EXCLUDE (whole),
       doc ->> 'sensor_id' AS sensor_id,
       doc ->> 'road_id' AS road_id,
       doc ->> 'road_type' AS road_type,
       doc ->> 'zone' AS zone,
       coalesce(doc ->> 'lane', 'Voie_1') AS lane,
       try_cast(whole[1] AS INTEGER) AS vehicle_count,
       if(isfinite(sent[2]), sent[2], NULL) AS average_speed,
       if(isfinite(sent[3]), sent[3], NULL) AS occupancy_rate,
       doc ->> 'event_time' AS event_time,
       whole[2] AS timestamp
FROM numbers
