-- uses: prepare_readings
SELECT reading_id, road_type, congestion_level, is_congested FROM prepare_readings
