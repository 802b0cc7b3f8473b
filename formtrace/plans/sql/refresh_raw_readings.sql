-- Each distinct raw row that names a robot and a run.
SELECT DISTINCT time, value, field, robot_id, run_uuid, sensor_type
FROM sensor_readings
WHERE robot_id IS NOT NULL AND run_uuid IS NOT NULL
