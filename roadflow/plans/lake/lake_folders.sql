-- The files directly in each folder.
SELECT regexp_extract(file_path, '(?s)^.*/') AS folder,
       count(*) AS files,
       count(*) FILTER (len(string_split(file_path, '/')) = 5 AND ends_with(file_path, '.json'))
           AS scanned_files
FROM lake_files
GROUP BY ALL
