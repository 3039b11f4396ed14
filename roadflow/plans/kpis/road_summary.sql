-- uses: kpi_figures
SELECT road_id, road_type, avg_speed, avg_vehicle_count, congestion_rate AS congestion_percentage,
       total_measurements, zone
FROM kpi_figures
WHERE grain = 'road'
