-- Force integrated along the path and over time.
SELECT run_uuid, robot_id, sum(joules) AS net_work_j, sum(abs(joules)) AS gross_work_j,
       sum(load * ms) / sum(ms) AS time_mean_force
FROM (
    SELECT run_uuid, robot_id, ts - lag(ts) OVER w AS ms, (f + lag(f) OVER w) / 2 AS load,
           ((fx + lag(fx) OVER w) * (x - lag(x) OVER w)
            + (fy + lag(fy) OVER w) * (y - lag(y) OVER w)
            + (fz + lag(fz) OVER w) * (z - lag(z) OVER w)) / 2000 AS joules
    FROM (SELECT *, sqrt(fx * fx + fy * fy + fz * fz) AS f FROM aligned_robots)
    WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
)
GROUP BY ALL
