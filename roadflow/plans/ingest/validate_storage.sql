-- uses: verdicts
SELECT message_id, storage_reason IS NULL AS is_valid, storage_reason AS reason FROM verdicts
