-- Counts of each kind of fault per run.
SELECT run_uuid, count(*) AS row_count, count(reason) AS invalid_rows,
       count(*) FILTER (reason IS NULL AND value IS NULL) AS null_values,
       count(*) FILTER (reason IS NULL AND isnan(value)) AS nan_values,
       count(*) FILTER (reason IS NULL AND isinf(value)) AS infinite_values,
       count(*) FILTER (reason IS NULL AND isfinite(value) AND (
           value < min_value AND NOT isnan(min_value) OR value > max_value
       )) AS out_of_range,
       count(*) - count(reason) - count(DISTINCT (robot_id, field, ts)) FILTER (reason IS NULL)
           AS surplus_rows,
       count(DISTINCT (robot_id, field)) FILTER (reason IS NULL AND isfinite(value))
           AS channels_observed
FROM judged_readings
LEFT JOIN sensor_channels ON channel = field || '_' || robot_id
WHERE run_uuid IS NOT NULL
GROUP BY run_uuid
