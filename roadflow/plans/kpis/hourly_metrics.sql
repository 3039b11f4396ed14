-- uses: kpi_figures, time_periods
SELECT zone, date, hour_of_day, avg_vehicle_count, avg_speed, avg_occupancy_rate, total_measurements,
       coalesce(time_period, 'Autre') AS time_period
FROM kpi_figures LEFT JOIN time_periods USING (hour_of_day)
WHERE grain = 'zone hour'
