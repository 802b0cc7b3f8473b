-- Mean and trend of each load cell's first observation in a run.
SELECT cell_id, robot_id, field, count(*) AS runs, avg(zero) AS mean_zero,
       if(min(ts) < max(ts), regr_slope(zero, ts) * 86400000, NULL) AS drift_per_day
FROM (
    SELECT run_uuid, robot_id, field, arg_min(value, ts) AS zero, min(ts) AS ts
    FROM observations
    WHERE field LIKE 'f%'
    GROUP BY ALL
)
JOIN forming_runs USING (run_uuid)
WHERE cell_id IS NOT NULL
GROUP BY ALL
