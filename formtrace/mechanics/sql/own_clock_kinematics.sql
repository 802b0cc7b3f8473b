-- Derivatives and running distance over each robot's position samples.
SELECT run_uuid, robot_id, ts, vx, vy, vz, sqrt(vx * vx + vy * vy + vz * vz) AS speed,
       sqrt((vx - lag(vx) OVER w) ^ 2 + (vy - lag(vy) OVER w) ^ 2 + (vz - lag(vz) OVER w) ^ 2) / dt
           AS acceleration,
       coalesce(sum(length) OVER w, 0) AS distance_so_far
FROM (SELECT *, dx / dt AS vx, dy / dt AS vy, dz / dt AS vz FROM position_steps)
WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
