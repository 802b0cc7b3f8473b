-- Total force in ten-second windows that start every five seconds.
SELECT run_uuid, robot_id, window_start, count(*) AS samples,
       avg(f) AS mean_force, max(f) AS peak_force
FROM (
    SELECT *, floor(ts / 5000)::BIGINT * 5000 - unnest([0, 5000]) AS window_start
    FROM force_samples
)
GROUP BY ALL
