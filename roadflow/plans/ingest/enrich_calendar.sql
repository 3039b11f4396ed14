-- uses: stream_ingest
SELECT message_id, event_time, year, month, day, hour FROM stream_ingest
