-- uses: kpi_figures
SELECT road_id, road_type, zone, date, avg_speed, avg_vehicle_count, total_measurements,
       congestion_count, congestion_rate AS congestion_percentage
FROM kpi_figures
WHERE grain = 'road day'
