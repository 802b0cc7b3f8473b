-- The sum of each robot's steps between consecutive rows of the wide table.
SELECT run_uuid, robot_id, sum(step) AS distance
FROM (
    SELECT run_uuid, robot_id,
           sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step
    FROM aligned_robots
    WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
)
GROUP BY ALL
