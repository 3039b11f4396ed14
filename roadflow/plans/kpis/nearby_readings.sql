-- uses: lake_scan(scanned_files = nearby_files) as nearby
SELECT * FROM nearby
