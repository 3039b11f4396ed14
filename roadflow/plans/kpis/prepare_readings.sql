-- uses: readings
WITH split AS (
    SELECT * REPLACE (if(isfinite(average_speed), average_speed, NULL) AS average_speed,
                      if(isfinite(occupancy_rate), occupancy_rate, NULL) AS occupancy_rate),
           regexp_extract(
               event_time,
               '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3])(?::([0-5]\d)(?::([0-5]\d)(?:\.(\d{6}|\d{3}))?)?)?'
               || '(?:Z|([+-])((?:0\d|1[0-7]):[0-5]\d|18:00))?)?$',
               ['d', 'h', 'm', 's', 'f', 'sign', 'shift']) AS t
    FROM readings
), timed AS (
    SELECT * EXCLUDE (t),
           try_cast(if(t.d >= '0001', t.d, NULL) AS DATE)
           + to_hours(concat('0', t.h)::INTEGER)
           + to_minutes(concat('0', t.m)::INTEGER)
           + to_seconds(concat('0', t.s)::INTEGER)
           + to_microseconds(rpad(coalesce(t.f, ''), 6, '0')::INTEGER)
           - to_minutes(if(t.sign = '-', -1, 1)
                        * (concat('0', t.shift[1:2])::INTEGER * 60 + concat('0', t.shift[4:5])::INTEGER))
               AS utc,
           CASE road_type WHEN 'autoroute' THEN [85, 40, 70, 60, 50, 80]
                          WHEN 'boulevard' THEN [80, 20, 65, 30, 45, 40]
                          ELSE [75, 10, 60, 15, 40, 20] END AS limits
    FROM split
)
SELECT * EXCLUDE (utc, limits),
       make_timestamptz(epoch_us(utc)) AS event_timestamp,
       strftime(utc, '%Y-%m-%d') AS date,
       hour(utc)::INTEGER AS hour_of_day,
       CASE WHEN occupancy_rate IS NULL OR average_speed IS NULL THEN NULL
            WHEN occupancy_rate > limits[1] OR average_speed < limits[2] THEN 'CRITICAL'
            WHEN occupancy_rate > limits[3] OR average_speed < limits[4] THEN 'HIGH'
            WHEN occupancy_rate > limits[5] OR average_speed < limits[6] THEN 'MEDIUM'
            ELSE 'LOW' END AS congestion_level,
       coalesce(congestion_level IN ('HIGH', 'CRITICAL'), false) AS is_congested
FROM timed
