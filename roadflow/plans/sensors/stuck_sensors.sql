-- uses: successive_readings
WITH numbered AS (
    SELECT *,
           count(*) FILTER ((previous.vehicle_count = vehicle_count
                             AND previous.average_speed = average_speed
                             AND previous.occupancy_rate = occupancy_rate) IS NOT TRUE)
               OVER (PARTITION BY sensor_id ORDER BY event_timestamp) AS run
    FROM successive_readings
)
SELECT sensor_id, min(event_timestamp) AS run_start, max(event_timestamp) AS run_end,
       count(*) AS readings, vehicle_count, average_speed, occupancy_rate
FROM numbered
GROUP BY sensor_id, run, vehicle_count, average_speed, occupancy_rate
HAVING count(*) >= 4
