-- Channels and instants with more than one valid row.
SELECT run_uuid, robot_id, field, ts, count(*) AS row_count,
       count(DISTINCT (time, value, raw_field, raw_sensor_type)) AS raw_variants,
       count(DISTINCT value) FILTER (isfinite(value)) AS finite_values,
       min(value) FILTER (isfinite(value)) AS min_value,
       max(value) FILTER (isfinite(value)) AS max_value,
       CASE WHEN raw_variants = 1 THEN 'exact'
            WHEN finite_values > 1 THEN 'conflict' ELSE 'equivalent' END AS kind
FROM valid_readings
GROUP BY run_uuid, robot_id, field, ts
HAVING count(*) > 1
