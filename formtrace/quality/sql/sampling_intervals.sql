-- The distribution of the time between a sensor's ticks.
SELECT run_uuid, robot_id, sensor_type, count(*) AS ticks, min(ms) AS min_ms, max(ms) AS max_ms,
       quantile_cont(ms, 0.5) AS median_ms, quantile_cont(ms, 0.95) AS p95_ms,
       1000 / median_ms AS rate_hz
FROM (SELECT *, ts - previous_ts AS ms FROM sensor_ticks)
GROUP BY run_uuid, robot_id, sensor_type
