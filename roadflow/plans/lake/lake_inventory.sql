-- uses: lake_folders, typed_lines
WITH named AS (
    SELECT *, regexp_extract(folder, '^year=(\d{4})/month=(\d\d)/day=(\d\d)/zone=([^/]*)/$',
                             ['y', 'm', 'd', 'z']) AS part
    FROM lake_folders
)
SELECT folder,
       nullif(part.y, '')::INTEGER AS year,
       nullif(part.m, '')::INTEGER AS month,
       nullif(part.d, '')::INTEGER AS day,
       if(part.y <> '', part.z, NULL) AS zone_key,
       files, scanned_files,
       count(home) AS lines,
       count(home) FILTER (
           coalesce(sensor_id, road_id, road_type, zone, lane, event_time) IS NULL
           AND coalesce(vehicle_count, average_speed, occupancy_rate, timestamp) IS NULL
       ) AS unreadable_lines
FROM named LEFT JOIN typed_lines ON home = folder
GROUP BY ALL
