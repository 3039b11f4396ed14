WITH judged AS (
    SELECT file_path AS old_path,
           coalesce(strlen(content), 0) AS size_bytes,
           coalesce(
               regexp_full_match(file_path, 'year=\d{4}/month=\d\d/day=\d\d/[^/]*/[^/]*\.json')
               AND try_strptime(file_path[:25], 'year=%Y/month=%m/day=%d')
                   BETWEEN DATE '0001-01-01' AND DATE '2024-02-28'
               AND '_archive/' || file_path NOT IN (SELECT file_path FROM lake_files),
               false) AS archived
    FROM lake_files
)
SELECT if(archived, '_archive/', '') || old_path AS file_path, old_path, archived, size_bytes
FROM judged
