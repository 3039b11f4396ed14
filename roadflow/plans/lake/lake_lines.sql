-- The non-blank lines of the live data files.
-- uses: scanned_files
SELECT *
FROM (
    SELECT file_path,
           regexp_extract(file_path, '(?s)^.*/') AS home,
           unnest(regexp_split_to_array(content, '\r?\n')) AS payload
    FROM scanned_files
)
WHERE NOT regexp_full_match(payload, '[ \t]*')
