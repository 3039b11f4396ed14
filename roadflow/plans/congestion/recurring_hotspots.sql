-- uses: congestion_hotspots
WITH serious AS (
    SELECT *, date::DATE - (dense_rank() OVER (PARTITION BY road_id ORDER BY date))::INTEGER AS streak
    FROM congestion_hotspots
    WHERE severity_level IN ('ÉLEVÉE', 'EXTRÊME') AND date IS NOT NULL AND road_id <> ''
)
SELECT road_id, min(date) AS first_date, max(date) AS last_date,
       count(DISTINCT date) AS days,
       count(DISTINCT date) FILTER (severity_level = 'EXTRÊME') AS extreme_days,
       sum(congestion_events)::BIGINT AS congestion_events
FROM serious
GROUP BY road_id, streak
HAVING count(DISTINCT date) >= 3
