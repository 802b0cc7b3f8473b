-- The forming robot's mean force in each tenth of its time in a run.
SELECT run_uuid, phase, avg(f) AS mean_force
FROM (
    SELECT run_uuid, f,
           (10 * (ts - min(ts) OVER w) // (max(ts) OVER w - min(ts) OVER w + 1))::INT AS phase
    FROM force_samples
    WHERE robot_id = 1
    WINDOW w AS (PARTITION BY run_uuid)
)
GROUP BY ALL
