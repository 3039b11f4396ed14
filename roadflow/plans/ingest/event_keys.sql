-- uses: coerced_payloads
SELECT message_id,
       CASE WHEN json_type(doc, 'sensor_id') IS DISTINCT FROM 'VARCHAR'
                 OR (timestamp IS NULL AND json_type(doc, 'timestamp') IS NOT NULL)
            THEN 'unknown_' || epoch_ms(broker_time)
            ELSE replace(sensor_id, '/', '_') || '_' || coalesce(timestamp, epoch_ms(broker_time))
       END || '.json' AS event_key
FROM coerced_payloads
WHERE status = 'object'
