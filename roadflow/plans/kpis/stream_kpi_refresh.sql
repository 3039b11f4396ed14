-- uses: zone_metrics(readings = refreshed_readings) as zones
SELECT * FROM zones
