-- uses: verdicts, event_keys
SELECT folder, event_key, message_id, payload
FROM verdicts JOIN event_keys USING (message_id)
WHERE lands
QUALIFY row_number() OVER (
    PARTITION BY folder, event_key ORDER BY broker_time DESC, message_id DESC) = 1
