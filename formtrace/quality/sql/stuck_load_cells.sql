-- Streaks of five or more equal force observations.
SELECT run_uuid, robot_id, field, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples, value
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, robot_id, field ORDER BY ts)
            - row_number() OVER (PARTITION BY run_uuid, robot_id, field, value ORDER BY ts)
            AS streak
    FROM observations
    WHERE field LIKE 'f%'
)
GROUP BY run_uuid, robot_id, field, value, streak
HAVING count(*) >= 5
