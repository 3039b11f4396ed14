-- uses: dedup_readings
WITH trips AS (
    SELECT road_id, date, roads.zone, is_congested,
           vehicle_count::DOUBLE * length_m / 1000 AS km,
           if(average_speed < speed_limit, km * (1 / average_speed - 1 / speed_limit), 0) AS delay
    FROM dedup_readings JOIN roads USING (road_id)
    WHERE vehicle_count > 0 AND average_speed > 0 AND length_m > 0 AND speed_limit > 0
)
SELECT road_id, date, zone,
       count(*) AS readings,
       sum(km) AS vehicle_km,
       sum(delay) AS delay_hours,
       coalesce(sum(delay) FILTER (is_congested), 0) AS congested_delay_hours
FROM trips
GROUP BY ALL
