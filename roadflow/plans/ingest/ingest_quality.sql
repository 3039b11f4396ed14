-- uses: verdicts
SELECT coalesce(day, 'all') AS broker_date,
       count(*) AS messages_processed,
       count(*) FILTER (is_valid) AS valid_messages,
       count(*) FILTER (NOT is_valid) AS invalid_messages,
       round(100000 * valid_messages // count(*) * 0.001, 2)::DOUBLE AS valid_percentage
FROM (SELECT is_valid, make_timestamp(epoch_us(broker_time))::DATE::VARCHAR AS day FROM verdicts)
GROUP BY ROLLUP (day)
HAVING count(*) > 0
