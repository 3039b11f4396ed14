-- uses: congestion_hotspots
SELECT * FROM congestion_hotspots WHERE severity_level = 'EXTRÊME'
