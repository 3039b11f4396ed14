-- uses: dedup_readings
SELECT sensor_id, event_timestamp, road_id,
       count(*) OVER last_hour AS window_readings,
       count(*) FILTER (is_congested) OVER last_hour AS window_congested,
       avg(average_speed) OVER last_hour AS rolling_speed
FROM dedup_readings
WINDOW last_hour AS (
    PARTITION BY road_id ORDER BY epoch_us(event_timestamp)
    RANGE BETWEEN 3599999999 PRECEDING AND CURRENT ROW)
