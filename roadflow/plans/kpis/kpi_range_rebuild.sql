-- uses: hourly_metrics(readings = lake_scan) as stored
-- uses: hourly_metrics(readings = nearby_readings) as rebuilt
SELECT * FROM stored WHERE date IS NULL OR date NOT IN ('2024-02-28', '2024-02-29')
UNION ALL
SELECT * FROM rebuilt WHERE date IN ('2024-02-28', '2024-02-29')
