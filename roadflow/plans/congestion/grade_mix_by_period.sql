-- uses: dedup_readings, time_periods
SELECT zone, isodow(date::DATE) >= 6 AS is_weekend, time_period,
       count(*) FILTER (congestion_level = 'LOW') AS low,
       count(*) FILTER (congestion_level = 'MEDIUM') AS medium,
       count(*) FILTER (congestion_level = 'HIGH') AS high,
       count(*) FILTER (congestion_level = 'CRITICAL') AS critical,
       count(*) FILTER (congestion_level IS NULL) AS ungraded,
       avg(is_congested::INTEGER) AS congested_share
FROM dedup_readings JOIN time_periods USING (hour_of_day)
GROUP BY ALL
