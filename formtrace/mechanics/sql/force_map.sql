-- The forming robot's force per design and 20 mm square.
SELECT design_id, floor(x / 20)::BIGINT AS grid_x, floor(y / 20)::BIGINT AS grid_y,
       count(*) AS samples, count(DISTINCT run_uuid) AS runs,
       avg(f) AS mean_force, max(f) AS peak_force
FROM match_force_to_position
JOIN forming_runs USING (run_uuid)
WHERE robot_id = 1 AND position_ts IS NOT NULL AND design_id IS NOT NULL
GROUP BY ALL
