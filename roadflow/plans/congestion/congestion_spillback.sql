-- uses: congestion_episodes, links
WITH lags AS (
    SELECT from_road_id, to_road_id,
           (SELECT min(epoch(up.episode_start) - epoch(down.episode_start)) / 60
            FROM congestion_episodes AS up
            WHERE up.road_id = from_road_id
              AND epoch(up.episode_start) - epoch(down.episode_start) BETWEEN 1 AND 1800) AS lag
    FROM links JOIN congestion_episodes AS down ON down.road_id = to_road_id
)
SELECT from_road_id, to_road_id,
       count(*) AS downstream_episodes,
       count(lag) AS followed_episodes,
       count(lag) / count(*) AS followed_share,
       avg(lag) AS avg_lag_minutes
FROM lags
GROUP BY ALL
