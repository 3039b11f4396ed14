-- uses: dedup_readings
WITH competing AS (
    SELECT zone, date, road_id,
           count(*) AS readings,
           count(*) FILTER (is_congested) AS congested_readings,
           congested_readings / count(*) AS congested_share
    FROM dedup_readings
    WHERE zone IS NOT NULL
    GROUP BY zone, date, road_id
    HAVING count(*) >= 12 AND congested_readings >= 1
)
SELECT zone, date,
       (row_number() OVER ranking)::INTEGER AS position,
       road_id, readings, congested_readings, congested_share
FROM competing
WINDOW ranking AS (PARTITION BY zone, date ORDER BY congested_share DESC, congested_readings DESC, road_id)
QUALIFY position <= 3
