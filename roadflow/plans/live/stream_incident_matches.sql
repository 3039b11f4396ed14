-- uses: verdicts
SELECT incident_id, message_id, road_id, kind, event_timestamp, congestion_level
FROM verdicts JOIN incident_reports USING (road_id)
WHERE is_valid AND is_congested
  AND event_timestamp BETWEEN started_at - INTERVAL 15 MINUTES AND started_at + INTERVAL 2 HOURS
