-- All columns but the time of processing.
-- uses: verdicts
SELECT message_id, topic_partition, topic_offset, payload AS original_data,
       'Validation failed' AS error, strict_reason AS reason
FROM verdicts
WHERE NOT is_valid
