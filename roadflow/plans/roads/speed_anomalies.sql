-- uses: dedup_readings
WITH centred AS (
    SELECT *,
           (road_id, hour_of_day, isodow(date::DATE) >= 6) AS situation,
           count(*) OVER (PARTITION BY situation) AS size,
           median(average_speed) OVER (PARTITION BY situation) AS median_speed
    FROM dedup_readings
    WHERE average_speed IS NOT NULL
)
SELECT sensor_id, event_timestamp, road_id, average_speed, median_speed,
       median(abs(average_speed - median_speed)) OVER (PARTITION BY situation) AS mad_speed,
       0.6745 * (average_speed - median_speed) / nullif(mad_speed, 0) AS score
FROM centred
WHERE size >= 12
QUALIFY mad_speed >= 0.001 AND abs(score) > 3.5
