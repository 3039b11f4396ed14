-- uses: typed_lines(lake_lines = landing_lines) as landed
SELECT * FROM landed
