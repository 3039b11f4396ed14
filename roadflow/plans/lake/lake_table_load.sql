-- uses: prepare_readings(readings = lake_scan) as scanned
-- uses: lake_inventory
SELECT file_path, sensor_id, road_id, road_type, zone, lane, vehicle_count, average_speed, occupancy_rate,
       event_time, timestamp, modified_at AS ingestion_time, year, month, day,
       if(event_timestamp IS NOT NULL, concat('0', event_time[12:13]), NULL)::INTEGER AS hour
FROM scanned
JOIN lake_files USING (file_path)
JOIN lake_inventory ON folder = regexp_extract(file_path, '(?s)^.*/')
WHERE coalesce(sensor_id, road_id, road_type, zone, lane, event_time) IS NOT NULL
   OR coalesce(vehicle_count, average_speed, occupancy_rate, timestamp) IS NOT NULL
