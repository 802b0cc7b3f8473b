-- Each position sample with the change since the robot's previous one.
SELECT *, lag(ts) OVER w AS start_ts, (ts - lag(ts) OVER w) / 1000 AS dt,
       x - lag(x) OVER w AS dx, y - lag(y) OVER w AS dy, z - lag(z) OVER w AS dz,
       sqrt(dx * dx + dy * dy + dz * dz) AS length
FROM position_samples
WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
