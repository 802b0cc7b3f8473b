-- Statistics of the total force over the trailing five seconds.
SELECT run_uuid, robot_id, ts, f, count(*) OVER w AS samples, avg(f) OVER w AS mean_force,
       max(f) OVER w AS max_force, stddev_samp(f) OVER w AS stddev_force
FROM force_samples
WINDOW w AS (
    PARTITION BY run_uuid, robot_id ORDER BY ts RANGE BETWEEN 5000 PRECEDING AND CURRENT ROW
)
