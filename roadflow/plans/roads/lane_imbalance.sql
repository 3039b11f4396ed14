-- uses: dedup_readings
WITH lanes AS (
    SELECT road_id, date, coalesce(lane, 'Voie_1') AS lane,
           sum(vehicle_count)::BIGINT AS vehicles,
           sum(vehicle_count * average_speed) / sum(vehicle_count) AS avg_speed
    FROM dedup_readings
    WHERE vehicle_count > 0 AND average_speed > 0
    GROUP BY 1, 2, 3
)
SELECT road_id, date, lane, vehicles,
       vehicles / sum(vehicles) OVER road AS vehicle_share,
       avg_speed,
       avg_speed / (sum(vehicles * avg_speed) OVER road / sum(vehicles) OVER road) AS speed_ratio
FROM lanes
WINDOW road AS (PARTITION BY road_id, date)
QUALIFY count(*) OVER road >= 2
