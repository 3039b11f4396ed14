-- uses: dedup_readings
WITH volumes AS (
    SELECT road_id, date,
           (epoch_us(event_timestamp) - epoch_us(date::DATE)) // 900000000 AS slot,
           sum(vehicle_count) AS volume,
           sum(sum(vehicle_count)) OVER (PARTITION BY road_id, date) AS total
    FROM dedup_readings
    WHERE vehicle_count > 0
    GROUP BY road_id, date, slot
)
SELECT road_id, date,
       make_timestamptz(epoch_us(date::DATE + to_minutes(15 * start))) AS peak_start,
       sum(volume)::BIGINT AS peak_vehicles,
       total::BIGINT AS day_vehicles,
       sum(volume) / (4 * max(volume)) AS peak_hour_factor
FROM volumes JOIN range(93) AS candidate(start) ON slot BETWEEN start AND start + 3
GROUP BY road_id, date, total, start
QUALIFY row_number() OVER (PARTITION BY road_id, date ORDER BY sum(volume) DESC, start) = 1
