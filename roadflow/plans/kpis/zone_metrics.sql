-- uses: kpi_figures
SELECT zone, date, avg_vehicle_count, avg_speed, avg_occupancy_rate, total_measurements,
       total_vehicles, congestion_rate
FROM kpi_figures
WHERE grain = 'zone day'
