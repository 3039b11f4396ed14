-- uses: decoded_payloads
SELECT message_id, status, len(json_keys(doc))::INTEGER AS key_count FROM decoded_payloads
