-- Stretches of consecutive steps in one state.
WITH labelled AS (
    SELECT *,
           CASE WHEN dt > 5 THEN 'gap' WHEN length / dt < 1 THEN 'dwell' ELSE 'moving' END AS state
    FROM position_steps
    WHERE dt IS NOT NULL
)
SELECT run_uuid, robot_id, min(start_ts) AS start_ts, max(ts) AS end_ts, state,
       count(*) AS step_count, sum(length) AS distance
FROM (
    SELECT *, row_number() OVER (PARTITION BY run_uuid, robot_id ORDER BY ts)
            - row_number() OVER (PARTITION BY run_uuid, robot_id, state ORDER BY ts) AS stretch
    FROM labelled
)
GROUP BY run_uuid, robot_id, state, stretch
