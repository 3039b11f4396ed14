-- The label of each hour of the day.
SELECT h::INTEGER AS hour_of_day,
       CASE WHEN h BETWEEN 7 AND 9 THEN 'Matin (7h-9h)'
            WHEN h BETWEEN 12 AND 14 THEN 'Midi (12h-14h)'
            WHEN h BETWEEN 17 AND 19 THEN 'Soir (17h-19h)'
            ELSE 'Autre' END AS time_period
FROM range(24) AS day(h)
