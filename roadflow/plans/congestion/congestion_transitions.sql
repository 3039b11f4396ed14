-- uses: successive_readings
WITH pairs AS (
    SELECT previous.road_type, previous.congestion_level AS from_level, congestion_level AS to_level
    FROM successive_readings
    WHERE gap <= 20 * 60 AND previous.road_id = road_id
)
SELECT *,
       count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY road_type, from_level) AS probability
FROM pairs
WHERE from_level IS NOT NULL AND to_level IS NOT NULL
GROUP BY road_type, from_level, to_level
