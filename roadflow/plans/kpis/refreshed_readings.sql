-- The history together with everything that the topic lands.
-- uses: stream_landing
SELECT * FROM lake_readings UNION ALL BY NAME SELECT * FROM stream_landing
