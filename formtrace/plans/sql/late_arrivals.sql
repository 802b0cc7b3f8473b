-- Each valid late reading with a finite value, once however often it was delivered.
SELECT DISTINCT run_uuid, robot_id, field, ts, value, arrival_id, received_at
FROM (
    SELECT * REPLACE (lower(trim(field, E' \t\r\n')) AS field,
                      lower(trim(sensor_type, E' \t\r\n')) AS sensor_type),
           epoch_ms(try_cast(regexp_replace(time, '(\.\d{3})\d+', '\1') AS TIMESTAMPTZ)) AS ts
    FROM late_readings
    WHERE regexp_full_match(
        time, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'
    )
)
WHERE run_uuid IS NOT NULL AND robot_id IN (1, 2) AND ts IS NOT NULL AND isfinite(value)
  AND (field IN ('x', 'y', 'z') AND sensor_type = 'encoder'
       OR field IN ('fx', 'fy', 'fz') AND sensor_type = 'load_cell')
