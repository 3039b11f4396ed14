-- uses: dedup_readings
SELECT road_id,
       count(*) AS readings,
       regr_intercept(average_speed, occupancy_rate) AS free_flow_speed,
       regr_slope(average_speed, occupancy_rate) AS slope,
       if(count(DISTINCT average_speed) > 1, corr(average_speed, occupancy_rate) ** 2, NULL) AS r_squared,
       if(slope < -0.001, -free_flow_speed / slope, NULL) AS jam_occupancy
FROM dedup_readings
WHERE average_speed > 0 AND occupancy_rate IS NOT NULL
GROUP BY road_id
HAVING count(*) >= 30 AND count(DISTINCT occupancy_rate) >= 2
