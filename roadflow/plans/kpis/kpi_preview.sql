-- uses: extreme_hotspots
SELECT *
FROM extreme_hotspots
ORDER BY congestion_events DESC, date NULLS FIRST, road_id NULLS FIRST, road_type NULLS FIRST,
         zone NULLS FIRST
LIMIT 5
