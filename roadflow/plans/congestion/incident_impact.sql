-- uses: dedup_readings
WITH incidents AS (
    SELECT incident_id, road_id, started_at,
           if(cleared_at > started_at, cleared_at, started_at + INTERVAL 1 HOUR) AS ended_at
    FROM incident_reports
    WHERE road_id IS NOT NULL AND started_at IS NOT NULL
)
SELECT i.*,
       count(*) FILTER (event_timestamp >= started_at) AS readings,
       count(*) FILTER (event_timestamp >= started_at AND is_congested) AS congested_readings,
       avg(average_speed) FILTER (event_timestamp >= started_at) AS speed_during,
       avg(average_speed) FILTER (event_timestamp < started_at) AS speed_before,
       speed_during / nullif(speed_before, 0) AS speed_ratio
FROM incidents AS i
LEFT JOIN dedup_readings AS r
    ON r.road_id = i.road_id
    AND event_timestamp >= started_at - INTERVAL 1 HOUR AND event_timestamp < ended_at
GROUP BY incident_id, i.road_id, started_at, ended_at
