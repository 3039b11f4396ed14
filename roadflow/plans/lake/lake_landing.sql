-- uses: landing_lines
SELECT folder, count(*) AS lines FROM landing_lines GROUP BY folder
