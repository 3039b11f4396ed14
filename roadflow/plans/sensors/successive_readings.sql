-- Each current reading with the sensor's one before it, and the seconds between them.
-- uses: dedup_readings
SELECT *,
       lag(r) OVER (PARTITION BY sensor_id ORDER BY event_timestamp) AS previous,
       (epoch_us(event_timestamp) - epoch_us((previous).event_timestamp)) / 1e6 AS gap
FROM dedup_readings AS r
