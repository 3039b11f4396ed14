-- uses: dedup_readings
WITH bands AS (
    SELECT road_id, least(floor(occupancy_rate / 5) * 5, 95)::INTEGER AS band_start,
           count(*) AS readings,
           avg(vehicle_count) AS avg_vehicle_count,
           avg(average_speed) AS avg_speed
    FROM dedup_readings
    WHERE vehicle_count IS NOT NULL AND average_speed IS NOT NULL AND occupancy_rate BETWEEN 0 AND 100
    GROUP BY ALL
)
SELECT *,
       band_start IS NOT DISTINCT FROM (
           SELECT first(other.band_start ORDER BY other.avg_vehicle_count DESC, other.band_start)
           FROM bands AS other
           WHERE other.road_id = bands.road_id AND other.readings >= 10) AS is_capacity
FROM bands
