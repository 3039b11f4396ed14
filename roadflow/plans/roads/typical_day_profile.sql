-- uses: dedup_readings
SELECT road_id, isodow(date::DATE) >= 6 AS is_weekend, hour_of_day,
       count(*) AS readings,
       count(DISTINCT date) AS days,
       avg(average_speed) AS avg_speed,
       stddev_samp(average_speed) AS stddev_speed,
       avg(vehicle_count) AS avg_vehicle_count,
       avg(is_congested::INTEGER) AS congested_share
FROM dedup_readings
WHERE average_speed IS NOT NULL
GROUP BY ALL
