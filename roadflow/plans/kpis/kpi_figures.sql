-- The published means and rates at every grain that a KPI table has. Quotients are taken in
-- integers and cut after the third decimal, which leaves rounding to two places exact.
-- uses: prepare_readings
SELECT CASE grouping(road_id, date, hour_of_day, is_congested)
           WHEN 15 THEN 'zone' WHEN 11 THEN 'zone day' WHEN 9 THEN 'zone hour'
           WHEN 7 THEN 'road' WHEN 3 THEN 'road day' WHEN 2 THEN 'road day state' END AS grain,
       zone, road_id, road_type, date, hour_of_day, is_congested,
       count(*) AS total_measurements,
       count(*) FILTER (is_congested) AS congestion_count,
       count(DISTINCT road_id) AS road_count,
       sum(vehicle_count)::BIGINT AS total_vehicles,
       round(100000 * congestion_count // count(*) * 0.001, 2)::DOUBLE AS congestion_rate,
       round(1000 * total_vehicles // count(vehicle_count) * 0.001, 2)::DOUBLE AS avg_vehicle_count,
       round((sum((average_speed * 1e9)::HUGEINT) // (count(average_speed) * 1000000))::BIGINT
             * 0.001, 2)::DOUBLE AS avg_speed,
       round((sum((occupancy_rate * 1e9)::HUGEINT) // (count(occupancy_rate) * 1000000))::BIGINT
             * 0.001, 2)::DOUBLE AS avg_occupancy_rate
FROM prepare_readings
GROUP BY zone, GROUPING SETS (
    (), (date), (date, hour_of_day),
    (road_id, road_type), (road_id, road_type, date), (road_id, road_type, date, is_congested))
