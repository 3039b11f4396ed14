-- All columns but the time of processing.
-- uses: verdicts
SELECT message_id, zone, road_id, congestion_level,
       round(occupancy_rate::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS current_occupancy,
       round(average_speed::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_speed,
       vehicle_count, event_time AS timestamp
FROM verdicts
WHERE is_valid AND is_congested
