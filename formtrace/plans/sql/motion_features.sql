-- The wide table with the velocity and acceleration of each position channel.
SELECT run_uuid, ts, fx_1, fx_2, fy_1, fy_2, fz_1, fz_2, x_1, x_2, y_1, y_2, z_1, z_2,
       vx_1, (vx_1 - lag(vx_1) OVER w) / dt AS ax_1,
       vx_2, (vx_2 - lag(vx_2) OVER w) / dt AS ax_2,
       vy_1, (vy_1 - lag(vy_1) OVER w) / dt AS ay_1,
       vy_2, (vy_2 - lag(vy_2) OVER w) / dt AS ay_2,
       vz_1, (vz_1 - lag(vz_1) OVER w) / dt AS az_1,
       vz_2, (vz_2 - lag(vz_2) OVER w) / dt AS az_2
FROM (
    SELECT *, (ts - lag(ts) OVER run) / 1000 AS dt,
           (x_1 - lag(x_1) OVER run) / dt AS vx_1,
           (x_2 - lag(x_2) OVER run) / dt AS vx_2,
           (y_1 - lag(y_1) OVER run) / dt AS vy_1,
           (y_2 - lag(y_2) OVER run) / dt AS vy_2,
           (z_1 - lag(z_1) OVER run) / dt AS vz_1,
           (z_2 - lag(z_2) OVER run) / dt AS vz_2
    FROM aligned_channels
    WINDOW run AS (PARTITION BY run_uuid ORDER BY ts)
)
WINDOW w AS (PARTITION BY run_uuid ORDER BY ts)
