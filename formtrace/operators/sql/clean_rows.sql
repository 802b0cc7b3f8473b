-- The clean long table without its free id column.
SELECT run_uuid, ts, strftime(epoch_ms(ts), '%Y-%m-%d') AS date, robot_id, field, sensor_type,
       last_value(observed IGNORE NULLS) OVER (PARTITION BY run_uuid, robot_id, field ORDER BY ts)
           AS value
FROM (
    SELECT run_uuid, robot_id, field, sensor_type, ts,
           min(value) FILTER (isfinite(value)) AS observed
    FROM valid_readings
    GROUP BY ALL
)
