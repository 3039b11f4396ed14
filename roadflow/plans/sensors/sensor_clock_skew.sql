-- uses: prepare_readings
SELECT sensor_id, date,
       count(*) AS readings,
       min(skew) AS min_skew_ms,
       list(skew ORDER BY skew)[(count(*) + 1) // 2] AS median_skew_ms,
       max(skew) AS max_skew_ms,
       abs(median_skew_ms) > 5000 AS is_skewed
FROM (
    SELECT *, timestamp - floor(epoch_us(event_timestamp) * 0.001)::BIGINT AS skew FROM prepare_readings
)
WHERE sensor_id <> '' AND skew IS NOT NULL
GROUP BY sensor_id, date
