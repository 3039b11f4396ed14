-- uses: verdicts
WITH batches AS (
    SELECT topic_partition,
           floor(topic_offset * 0.01)::BIGINT AS batch_no,
           count(*) AS total,
           count(*) FILTER (lands) AS success,
           count(*) FILTER (NOT lands) AS failed,
           count(DISTINCT folder) FILTER (lands) AS folders
    FROM verdicts
    GROUP BY ALL
)
SELECT *,
       (sum(total) OVER so_far)::BIGINT AS messages_received,
       (sum(success) OVER so_far)::BIGINT AS messages_written,
       (sum(failed) OVER so_far)::BIGINT AS messages_failed,
       count(*) OVER so_far AS batches_written
FROM batches
WINDOW so_far AS (PARTITION BY topic_partition ORDER BY batch_no)
