-- The readings that landed before five past midnight after their date, or at an unknown time.
-- uses: prepare_readings
SELECT * EXCLUDE (event_timestamp, date, hour_of_day, congestion_level, is_congested)
FROM prepare_readings
WHERE (epoch_us(ingestion_time) >= epoch_us(date::DATE + INTERVAL '1 day 5 minutes')) IS NOT TRUE
