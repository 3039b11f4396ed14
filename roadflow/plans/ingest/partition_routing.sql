-- uses: verdicts
SELECT message_id, folder FROM verdicts WHERE status = 'object'
