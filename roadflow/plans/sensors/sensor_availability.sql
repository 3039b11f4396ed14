-- uses: dedup_readings
WITH expected AS (
    SELECT DISTINCT sensor_id, start
    FROM sensor_installs,
         range(TIMESTAMP '2024-02-12', TIMESTAMP '2024-02-28', INTERVAL 15 MINUTES) AS quarter(start)
    WHERE sensor_id IS NOT NULL
      AND epoch_us(installed_at) <= epoch_us(start)
      AND (removed_at IS NULL OR epoch_us(removed_at) > epoch_us(start))
), reported AS (
    SELECT DISTINCT sensor_id, true AS heard,
           time_bucket(INTERVAL 15 MINUTES, make_timestamp(epoch_us(event_timestamp))) AS start
    FROM dedup_readings
)
SELECT sensor_id, start::DATE::VARCHAR AS date,
       count(*) AS expected_quarters,
       count(heard) AS reported_quarters,
       count(heard) / count(*) AS availability
FROM expected LEFT JOIN reported USING (sensor_id, start)
GROUP BY ALL
