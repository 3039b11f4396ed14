-- uses: road_hourly_series, links
WITH RECURSIVE jammed AS (
    SELECT hour_start, road_id, congested_readings FROM road_hourly_series WHERE is_congested
), neighbours AS (
    SELECT from_road_id AS a, to_road_id AS b FROM links UNION SELECT to_road_id, from_road_id FROM links
), connected AS (
    SELECT hour_start, road_id, road_id AS member, congested_readings FROM jammed
    UNION
    SELECT c.hour_start, c.road_id, j.road_id, j.congested_readings
    FROM connected AS c
    JOIN neighbours ON a = c.member
    JOIN jammed AS j ON j.road_id = b AND j.hour_start = c.hour_start
)
SELECT hour_start, road_id,
       min(member) AS cluster_id,
       count(*) AS cluster_roads,
       sum(congested_readings)::BIGINT AS cluster_congested_readings
FROM connected
GROUP BY ALL
