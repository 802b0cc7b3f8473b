-- Distance and force from the observations that are no outliers.
WITH instants AS (
    SELECT *, sqrt(fx * fx + fy * fy + fz * fz) AS f
    FROM (SELECT * FROM observations ANTI JOIN outliers_iqr USING (run_uuid, robot_id, field, ts))
    PIVOT (min(value) FOR field IN ('x', 'y', 'z', 'fx', 'fy', 'fz'))
), facts AS (
    SELECT DISTINCT run_uuid, robot_id FROM observations
    UNION ALL BY NAME
    SELECT run_uuid, robot_id, value AS outlier FROM outliers_iqr
    UNION ALL BY NAME
    SELECT run_uuid, robot_id, f FROM instants
    UNION ALL BY NAME
    SELECT run_uuid, robot_id,
           sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step
    FROM instants
    WHERE x + y + z IS NOT NULL
    WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
)
SELECT run_uuid, robot_id, count(outlier) AS removed, sum(step) AS distance,
       avg(f) AS mean_force, max(f) AS peak_force
FROM facts
GROUP BY ALL
