-- uses: successive_readings
WITH numbered AS (
    SELECT *,
           count(*) FILTER (previous.road_id IS DISTINCT FROM road_id)
               OVER (PARTITION BY sensor_id ORDER BY event_timestamp) AS run
    FROM successive_readings
)
SELECT sensor_id, run::INTEGER AS version, road_id,
       min(event_timestamp) AS valid_from,
       lead(min(event_timestamp)) OVER (PARTITION BY sensor_id ORDER BY run) AS valid_to,
       max(event_timestamp) AS last_seen,
       count(*) AS readings
FROM numbered
GROUP BY sensor_id, run, road_id
