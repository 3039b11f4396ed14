WITH beneath AS (
    SELECT file_path[:n] AS folder, coalesce(strlen(content), 0) AS size, modified_at
    FROM lake_files, unnest(range(length(file_path) + 1)) AS cut(n)
    WHERE n = 0 OR file_path[n] = '/'
)
SELECT folder,
       (len(string_split(folder, '/')) - 1)::INTEGER AS depth,
       count(*) AS files,
       count(*) FILTER (size = 0) AS empty_files,
       sum(size)::BIGINT AS total_bytes,
       max(size) AS largest_bytes,
       max(modified_at) AS last_modified
FROM beneath
GROUP BY folder
