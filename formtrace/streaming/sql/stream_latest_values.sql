-- Each channel's newest observation and how far it lags its run.
SELECT *, max(ts) OVER (PARTITION BY run_uuid) - ts AS behind_ms, behind_ms > 5000 AS stale
FROM (
    SELECT run_uuid, robot_id, field, max(ts) AS ts, arg_max(value, ts) AS value
    FROM observations
    GROUP BY ALL
)
