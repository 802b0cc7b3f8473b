-- Every raw row with tidy names, its instant, and the reason to refuse it, if any.
SELECT *,
       CASE WHEN run_uuid IS NULL THEN 'missing_run'
            WHEN robot_id IS NULL OR robot_id NOT IN (1, 2) THEN 'bad_robot'
            WHEN ts IS NULL THEN 'bad_time'
            WHEN field IS NULL OR field NOT IN ('x', 'y', 'z', 'fx', 'fy', 'fz') THEN 'bad_field'
            WHEN sensor_type IS NULL OR sensor_type NOT IN ('encoder', 'load_cell')
                THEN 'bad_sensor_type'
            WHEN (field LIKE 'f%') != (sensor_type = 'load_cell') THEN 'sensor_mismatch'
       END AS reason
FROM (
    SELECT time, value, robot_id, run_uuid, field AS raw_field, sensor_type AS raw_sensor_type,
           lower(trim(field, E' \t\r\n')) AS field,
           lower(trim(sensor_type, E' \t\r\n')) AS sensor_type,
           CASE WHEN regexp_full_match(
               time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
           ) THEN epoch_ms(try_cast(regexp_replace(time, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ))
           END AS ts
    FROM sensor_readings
)
