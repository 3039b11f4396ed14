-- uses: verdicts, dedup_readings
WITH baselines AS (
    SELECT road_id, hour_of_day, isodow(date::DATE) >= 6 AS is_weekend,
           count(average_speed) AS size,
           sum(average_speed::DECIMAL(24, 9)) AS total
    FROM dedup_readings
    GROUP BY ALL
)
SELECT message_id, road_id, event_timestamp, average_speed,
       total / size AS baseline_speed,
       average_speed / baseline_speed AS speed_ratio
FROM (SELECT *, isodow(date::DATE) >= 6 AS is_weekend FROM verdicts WHERE is_valid)
JOIN baselines USING (road_id, hour_of_day, is_weekend)
WHERE size >= 8 AND total > 0 AND 2 * size * average_speed::DECIMAL(18, 9) < total
