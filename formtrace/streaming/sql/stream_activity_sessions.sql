-- Each robot's ticks, split at pauses of more than fifteen seconds.
SELECT run_uuid, robot_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS ticks,
       (max(ts) - min(ts)) / 1000 AS duration_s
FROM (
    SELECT *, count(*) FILTER (pause > 15000) OVER (PARTITION BY run_uuid, robot_id ORDER BY ts)
               AS session
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY run_uuid, robot_id ORDER BY ts) AS pause
        FROM (SELECT DISTINCT run_uuid, robot_id, ts FROM valid_readings)
    )
)
GROUP BY run_uuid, robot_id, session
