-- uses: prepare_readings
SELECT * EXCLUDE (is_congested) FROM prepare_readings WHERE is_congested
