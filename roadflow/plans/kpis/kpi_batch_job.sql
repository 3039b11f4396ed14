-- uses: run_report(readings = lake_scan) as report
-- uses: kpi_figures(readings = lake_scan) as figures
SELECT *,
       (SELECT count(*) FROM figures WHERE grain = 'zone day') AS zone_rows,
       (SELECT count(*) FROM figures WHERE grain = 'road day') AS road_rows,
       (SELECT count(*) FROM figures WHERE grain = 'zone hour') AS hourly_rows,
       (SELECT count(*) FROM figures WHERE grain = 'road day state' AND is_congested) AS hotspot_rows
FROM report
