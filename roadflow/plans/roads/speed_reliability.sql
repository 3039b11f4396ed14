-- uses: dedup_readings, time_periods
WITH moving AS (
    SELECT *, quantile_cont(average_speed, 0.85) OVER (PARTITION BY road_id) AS free_flow_speed
    FROM dedup_readings JOIN time_periods USING (hour_of_day)
    WHERE average_speed > 0
)
SELECT road_id, time_period,
       count(*) AS readings,
       quantile_cont(average_speed, 0.05) AS p05_speed,
       quantile_cont(average_speed, 0.5) AS p50_speed,
       quantile_cont(average_speed, 0.85) AS p85_speed,
       free_flow_speed,
       free_flow_speed / p05_speed AS planning_time_index
FROM moving
GROUP BY road_id, time_period, free_flow_speed
