-- The distinct instants of each sensor, each with the one before it.
SELECT *, lag(ts) OVER (PARTITION BY run_uuid, robot_id, sensor_type ORDER BY ts) AS previous_ts
FROM (SELECT DISTINCT run_uuid, robot_id, sensor_type, ts FROM valid_readings)
