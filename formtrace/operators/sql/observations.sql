-- The least finite value per channel and instant.
SELECT run_uuid, robot_id, field, ts, min(value) AS value
FROM valid_readings
WHERE isfinite(value)
GROUP BY ALL
