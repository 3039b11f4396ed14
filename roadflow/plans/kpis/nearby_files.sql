-- The live and archived data files of the rebuilt dates and the days beside them.
SELECT *
FROM lake_files
WHERE regexp_full_match(
    file_path, '(_archive/)?year=2024/(month=02/day=2[789]|month=03/day=01)/zone=[^/]*/[^/]*[.]json')
