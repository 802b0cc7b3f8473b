-- The forming robot's located force samples, each with the layer that is nearest in height.
SELECT run_uuid, cell_id, ts, f, layer, z - height AS lift
FROM match_force_to_position
JOIN forming_runs USING (run_uuid)
JOIN (
    SELECT design_id, layer, max(z) AS height FROM planned_paths WHERE isfinite(z) GROUP BY ALL
) USING (design_id)
WHERE robot_id = 1 AND position_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY run_uuid, ts ORDER BY abs(z - height), layer) = 1
