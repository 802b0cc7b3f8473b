-- Each cell of the wide table with its channel's nearest values: a at ta before, b at tb after.
SELECT run_uuid, ts, channel, value,
       last_value(value IGNORE NULLS) OVER back AS a,
       max(ts) FILTER (value IS NOT NULL) OVER back AS ta,
       last_value(value IGNORE NULLS) OVER ahead AS b,
       min(ts) FILTER (value IS NOT NULL) OVER ahead AS tb,
       arg_min(value, ts) OVER (PARTITION BY run_uuid, channel) AS earliest
FROM (
    SELECT run_uuid, ts, unnest([
        'fx_1', 'fx_2', 'fy_1', 'fy_2', 'fz_1', 'fz_2', 'x_1', 'x_2', 'y_1', 'y_2', 'z_1', 'z_2'
    ]) AS channel
    FROM (SELECT DISTINCT run_uuid, ts FROM clean_rows)
)
LEFT JOIN (SELECT run_uuid, ts, field || '_' || robot_id AS channel, value FROM clean_rows)
    USING (run_uuid, ts, channel)
WINDOW back AS (PARTITION BY run_uuid, channel ORDER BY ts),
       ahead AS (PARTITION BY run_uuid, channel ORDER BY ts DESC)
