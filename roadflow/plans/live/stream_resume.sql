-- uses: verdicts
SELECT consumer, topic_partition,
       count(*) AS messages,
       count(*) FILTER (if(consumer = 'ingestor', is_valid, lands)) AS accepted,
       min(topic_offset) AS first_offset,
       max(topic_offset) + 1 AS next_offset,
       next_offset - first_offset - messages AS missing_offsets
FROM (SELECT *, unnest(['ingestor', 'writer']) AS consumer FROM verdicts)
GROUP BY consumer, topic_partition
