-- uses: verdicts
SELECT sensor_id,
       count(*) AS messages,
       count(strict_reason) AS rejected,
       rejected / messages AS reject_share,
       first(strict_reason ORDER BY alike DESC, strict_reason) AS top_reason,
       max(broker_time) FILTER (NOT is_valid) AS last_rejected_at
FROM (SELECT *, count(strict_reason) OVER (PARTITION BY sensor_id, strict_reason) AS alike FROM verdicts)
GROUP BY sensor_id
