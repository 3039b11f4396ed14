-- uses: prepare_readings
SELECT road_id, count(*) AS approx_congested, (sum(count(*)) OVER ())::BIGINT AS total_congested
FROM prepare_readings
WHERE is_congested AND road_id <> ''
GROUP BY road_id
QUALIFY approx_congested >= 0.002 * total_congested
