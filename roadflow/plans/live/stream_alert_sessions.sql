-- uses: verdicts
WITH alerts AS (
    SELECT *, event_timestamp > lag(event_timestamp) OVER in_order + INTERVAL 30 MINUTES AS opens
    FROM verdicts
    WHERE is_valid AND is_congested
    WINDOW in_order AS (PARTITION BY road_id ORDER BY event_timestamp)
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY road_id ORDER BY event_timestamp) AS session
    FROM alerts
)
SELECT road_id,
       min(event_timestamp) AS first_alert,
       max(event_timestamp) AS last_alert,
       count(*) AS alerts,
       count(*) FILTER (congestion_level = 'CRITICAL') AS critical_alerts,
       min(average_speed) AS min_speed
FROM numbered
GROUP BY road_id, session
