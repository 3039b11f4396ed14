-- uses: kpi_figures
SELECT zone, road_id, road_type, date,
       total_measurements AS congestion_events,
       avg_occupancy_rate AS avg_occupancy_during_congestion,
       avg_speed AS avg_speed_during_congestion,
       avg_vehicle_count AS avg_vehicles_during_congestion,
       CASE WHEN avg_occupancy_rate > 80 THEN 'EXTRÊME'
            WHEN avg_occupancy_rate > 70 THEN 'ÉLEVÉE'
            ELSE 'MODÉRÉE' END AS severity_level
FROM kpi_figures
WHERE grain = 'road day state' AND is_congested
