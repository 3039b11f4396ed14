-- uses: verdicts
SELECT zone,
       make_timestamptz(slot * 900000000) AS window_start,
       make_timestamptz((slot + 4) * 900000000) AS window_end,
       count(*) AS readings,
       sum(vehicle_count)::BIGINT AS total_vehicles,
       avg(average_speed) AS avg_speed,
       avg(is_congested::INTEGER) AS congested_share
FROM (
    SELECT *, floor(epoch_us(event_timestamp) / 900e6)::BIGINT - unnest(range(4)) AS slot
    FROM verdicts
    WHERE is_valid
)
GROUP BY zone, slot
