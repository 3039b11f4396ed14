-- uses: typed_lines
SELECT * EXCLUDE (home) FROM typed_lines
