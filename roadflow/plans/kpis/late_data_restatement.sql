-- uses: zone_metrics
-- uses: zone_metrics(readings = on_time_readings) as at_close
SELECT now.zone, now.date,
       now.total_measurements - coalesce(at_close.total_measurements, 0) AS late_readings,
       coalesce(at_close.total_measurements, 0) AS first_measurements,
       at_close.avg_speed AS first_avg_speed,
       at_close.congestion_rate AS first_congestion_rate,
       now.total_measurements AS final_measurements,
       now.avg_speed AS final_avg_speed,
       now.congestion_rate AS final_congestion_rate
FROM zone_metrics AS now
LEFT JOIN at_close ON at_close.zone IS NOT DISTINCT FROM now.zone AND at_close.date = now.date
WHERE now.date IS NOT NULL AND late_readings > 0
