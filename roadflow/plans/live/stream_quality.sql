-- uses: verdicts
SELECT count(*) AS messages_processed,
       count(*) FILTER (is_valid) AS valid_messages,
       count(*) FILTER (NOT is_valid) AS invalid_messages,
       count(*) FILTER (lands) AS messages_written,
       count(*) FILTER (NOT lands) AS messages_failed,
       round(100000 * valid_messages // count(*) * 0.001, 2)::DOUBLE AS valid_percentage,
       max(broker_time) AS last_broker_time
FROM verdicts
HAVING count(*) > 0
