-- uses: dedup_readings
WITH jammed AS (
    SELECT road_id,
           floor(epoch_us(event_timestamp) / 900e6)::BIGINT AS slot,
           count(*) FILTER (is_congested) AS congested,
           count(*) FILTER (congestion_level = 'CRITICAL') AS critical,
           min(average_speed) AS slowest
    FROM dedup_readings
    GROUP BY road_id, slot
    HAVING 2 * congested >= count(*)
)
SELECT road_id,
       make_timestamptz(min(slot) * 900000000) AS episode_start,
       make_timestamptz((max(slot) + 1) * 900000000) AS episode_end,
       15 * count(*) AS duration_minutes,
       sum(congested)::BIGINT AS congested_readings,
       sum(critical)::BIGINT AS critical_readings,
       min(slowest) AS min_speed
FROM (SELECT *, slot - row_number() OVER (PARTITION BY road_id ORDER BY slot) AS run FROM jammed)
GROUP BY road_id, run
