-- uses: links
WITH RECURSIVE routes AS (
    SELECT to_road_id AS destination, from_road_id AS upstream_road_id, 0::BIGINT AS distance
    FROM links
    WHERE to_road_id IN (SELECT road_id FROM incident_reports)
    UNION
    SELECT destination, from_road_id, distance + length_m
    FROM routes
    JOIN roads ON road_id = upstream_road_id
    JOIN links ON to_road_id = upstream_road_id
    WHERE length_m >= 0 AND distance + length_m <= 2000
)
SELECT incident_id, upstream_road_id, min(distance) AS distance_m
FROM incident_reports JOIN routes ON destination = road_id
WHERE upstream_road_id <> road_id
GROUP BY ALL
