-- All columns but the number of files afterwards, which is only bounded.
-- uses: lake_folders, lake_lines
SELECT folder,
       scanned_files AS files_before,
       count(*) AS lines,
       count(DISTINCT payload) AS distinct_lines,
       sum(strlen(payload))::BIGINT AS line_bytes
FROM lake_folders JOIN lake_lines ON home = folder
GROUP BY ALL
