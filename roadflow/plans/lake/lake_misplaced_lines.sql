-- uses: verdicts(payloads = lake_lines) as routed
SELECT file_path, folder AS expected_folder, count(*) AS lines
FROM routed
WHERE status = 'object' AND folder <> home
GROUP BY ALL
