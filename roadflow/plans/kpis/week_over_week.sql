-- uses: zone_metrics
SELECT day.zone, day.date, day.avg_speed, day.congestion_rate, day.total_vehicles,
       round(day.avg_speed - earlier.avg_speed, 2) AS speed_change,
       round(day.congestion_rate - earlier.congestion_rate, 2) AS congestion_change,
       day.total_vehicles / nullif(earlier.total_vehicles, 0) AS vehicles_ratio
FROM zone_metrics AS day
LEFT JOIN zone_metrics AS earlier
    ON earlier.zone IS NOT DISTINCT FROM day.zone AND earlier.date::DATE = day.date::DATE - 7
WHERE day.date IS NOT NULL
