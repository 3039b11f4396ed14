-- The live data files.
SELECT * FROM lake_files WHERE len(string_split(file_path, '/')) = 5 AND ends_with(file_path, '.json')
