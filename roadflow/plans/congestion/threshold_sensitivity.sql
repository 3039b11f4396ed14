-- uses: dedup_readings
WITH graded AS (
    SELECT *,
           if(road_type IN ('autoroute', 'boulevard'), road_type, 'other') AS road_class,
           CASE road_type WHEN 'autoroute' THEN [85, 40, 70, 60, 50, 80]
                          WHEN 'boulevard' THEN [80, 20, 65, 30, 45, 40]
                          ELSE [75, 10, 60, 15, 40, 20] END AS limits,
           unnest([-10, -5, 0, 5, 10]) AS o
    FROM dedup_readings
    WHERE congestion_level IS NOT NULL
), regraded AS (
    SELECT *,
           CASE WHEN occupancy_rate > limits[1] + o OR average_speed < limits[2] + s THEN 'CRITICAL'
                WHEN occupancy_rate > limits[3] + o OR average_speed < limits[4] + s THEN 'HIGH'
                WHEN occupancy_rate > limits[5] + o OR average_speed < limits[6] + s THEN 'MEDIUM'
                ELSE 'LOW' END AS grade
    FROM (SELECT *, unnest([-5, 0, 5]) AS s FROM graded)
)
SELECT o AS occupancy_shift, s AS speed_shift, road_class,
       count(*) AS readings,
       count(*) FILTER (grade IN ('HIGH', 'CRITICAL')) AS congested_readings,
       count(*) FILTER (grade <> congestion_level) AS regraded_readings
FROM regraded
GROUP BY ALL
