-- uses: prepare_readings, road_metrics
WITH seen AS (
    SELECT [road_id, road_type, zone, date] AS key,
           count(*) FILTER (ingestion_time < TIMESTAMPTZ '2024-02-17 00:00:00+00') AS in_first,
           count(*) FILTER (ingestion_time < TIMESTAMPTZ '2024-02-22 00:00:00+00') AS in_second
    FROM prepare_readings
    GROUP BY ALL
)
SELECT road_metrics.*,
       CASE WHEN in_first > 0 THEN 1 WHEN in_second > 0 THEN 2 ELSE 3 END AS first_run,
       4 - first_run AS versions,
       in_first NOT IN (0, total_measurements) OR in_second NOT IN (0, total_measurements) AS revised
FROM road_metrics JOIN seen ON key IS NOT DISTINCT FROM [road_id, road_type, zone, date]
