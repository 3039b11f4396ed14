WITH scoped AS (
    SELECT unnest([topic_partition, NULL]) AS topic_partition, epoch_us(broker_time) AS micros, payload
    FROM topic_messages
), minutes AS (
    SELECT *, count(*) OVER (PARTITION BY topic_partition, micros // 60000000) AS in_minute
    FROM scoped
)
SELECT topic_partition,
       count(*) AS messages,
       coalesce(sum(strlen(payload)), 0)::BIGINT AS payload_bytes,
       (max(micros) - min(micros)) / 1e6 AS elapsed_seconds,
       coalesce(round(1000000000 * count(*) // nullif(max(micros) - min(micros), 0) * 0.001, 2),
                0)::DOUBLE AS messages_per_second,
       max(in_minute) AS peak_minute_messages
FROM minutes
GROUP BY topic_partition
