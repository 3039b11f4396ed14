-- uses: congestion_hotspots(readings = stream_landing) as hotspots
SELECT * FROM hotspots
