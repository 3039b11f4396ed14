-- uses: prepare_readings
SELECT grouping(zone, road_type, date)::INTEGER AS rollup_level, zone, road_type, date,
       count(*) AS total_measurements,
       count(DISTINCT road_id) AS road_count,
       sum(vehicle_count)::BIGINT AS total_vehicles,
       sum(average_speed * vehicle_count) FILTER (vehicle_count > 0)
           / sum(vehicle_count) FILTER (vehicle_count > 0 AND average_speed IS NOT NULL)
           AS weighted_speed,
       avg(is_congested::INTEGER) AS congested_share
FROM prepare_readings
GROUP BY CUBE (zone, road_type, date)
HAVING count(*) > 0
