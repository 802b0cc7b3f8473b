-- The refused raw rows as they came, with the reason.
SELECT time, value, raw_field AS field, robot_id, run_uuid, raw_sensor_type AS sensor_type, reason
FROM judged_readings
WHERE reason IS NOT NULL
