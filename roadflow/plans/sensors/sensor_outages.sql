-- uses: successive_readings
SELECT sensor_id,
       previous.event_timestamp AS gap_start,
       event_timestamp AS gap_end,
       previous.road_id AS road_id,
       previous.road_id <> r.road_id AS road_changed,
       round(gap / 900)::BIGINT - 1 AS missed_readings
FROM successive_readings AS r
WHERE gap > 45 * 60
