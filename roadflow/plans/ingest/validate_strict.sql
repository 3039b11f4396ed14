-- uses: verdicts
SELECT message_id, is_valid, strict_reason AS reason FROM verdicts
