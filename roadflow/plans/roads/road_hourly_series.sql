-- uses: dedup_readings
SELECT road_id,
       make_timestamptz(epoch_us(date::DATE + to_hours(hour_of_day))) AS hour_start,
       count(*) AS readings,
       count(DISTINCT sensor_id) AS sensors,
       count(*) FILTER (r.is_congested) AS congested_readings,
       avg(vehicle_count) AS avg_vehicle_count,
       avg(average_speed) AS avg_speed,
       avg(occupancy_rate) AS avg_occupancy_rate,
       2 * congested_readings >= count(*) AS is_congested
FROM dedup_readings AS r
GROUP BY road_id, date, hour_of_day
