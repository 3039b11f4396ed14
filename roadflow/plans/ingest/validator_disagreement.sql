-- uses: verdicts
SELECT coalesce(v.strict_reason, 'ok') AS strict_reason,
       coalesce(v.storage_reason, 'ok') AS storage_reason,
       count(*) AS messages,
       count(*) / (SELECT count(*) FROM verdicts) AS share,
       min(message_id) AS first_message_id,
       (v.strict_reason IS NULL) <> (v.storage_reason IS NULL) AS disagree
FROM verdicts AS v
GROUP BY v.strict_reason, v.storage_reason
