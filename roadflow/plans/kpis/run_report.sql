-- uses: readings
SELECT count(*) AS records_processed,
       count(DISTINCT [zone]) AS zones_count,
       count(DISTINCT [road_id]) AS roads_count,
       4::BIGINT AS metrics_generated
FROM readings
HAVING count(*) > 0
