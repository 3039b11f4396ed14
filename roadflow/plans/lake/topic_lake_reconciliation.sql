-- uses: stream_landing, lake_scan
WITH sent AS (
    SELECT sensor_id, event_time, count(*) AS n FROM stream_landing GROUP BY ALL
), stored AS (
    SELECT sensor_id, event_time, count(*) AS n FROM lake_scan WHERE event_time IS NOT NULL GROUP BY ALL
)
SELECT coalesce(sent.event_time, stored.event_time)[:10] AS written_date,
       coalesce(sent.sensor_id, stored.sensor_id) AS sensor_id,
       coalesce(sum(sent.n), 0)::BIGINT AS topic_rows,
       coalesce(sum(stored.n), 0)::BIGINT AS lake_rows,
       sum(least(coalesce(sent.n, 0), coalesce(stored.n, 0)))::BIGINT AS matched,
       topic_rows - matched AS missing_in_lake,
       lake_rows - matched AS extra_in_lake
FROM sent
FULL JOIN stored
    ON sent.sensor_id IS NOT DISTINCT FROM stored.sensor_id AND sent.event_time = stored.event_time
GROUP BY 1, 2
