-- uses: kpi_figures(readings = defaulted_readings) as figures
SELECT zone, avg_vehicle_count, avg_speed, avg_occupancy_rate, congestion_rate, total_vehicles,
       road_count
FROM figures
WHERE grain = 'zone'
