-- uses: prepare_readings
SELECT zone, date,
       count(*) FILTER (delay IS NULL) AS unknown_delay,
       count(*) FILTER (delay < 0) AS early,
       count(*) FILTER (delay BETWEEN 0 AND 300) AS within_5_minutes,
       count(*) FILTER (delay > 300 AND delay <= 3600) AS within_hour,
       count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day,
       count(*) FILTER (delay > 86400) AS over_day,
       max(delay) AS max_delay_seconds
FROM (
    SELECT *, (epoch_us(ingestion_time) - epoch_us(event_timestamp)) / 1e6 AS delay FROM prepare_readings
)
GROUP BY zone, date
