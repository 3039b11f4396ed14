-- uses: road_hourly_series
WITH known AS (
    SELECT road_id, hour_start, avg_speed,
           lead(avg_speed) OVER in_order AS next_speed,
           (epoch(lead(hour_start) OVER in_order) - epoch(hour_start))::BIGINT // 3600 AS gap
    FROM road_hourly_series
    WHERE avg_speed IS NOT NULL
    WINDOW in_order AS (PARTITION BY road_id ORDER BY hour_start)
)
SELECT road_id, hour_start, avg_speed AS speed, false AS is_filled FROM known
UNION ALL
SELECT road_id, hour_start + to_hours(step), (avg_speed * (gap - step) + next_speed * step) / gap, true
FROM (SELECT *, unnest(range(1, gap)) AS step FROM known WHERE gap <= 6)
