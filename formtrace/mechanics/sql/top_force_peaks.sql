-- The ten highest local force maxima per design and robot.
SELECT design_id, robot_id,
       row_number() OVER (PARTITION BY design_id, robot_id ORDER BY f DESC, run_uuid, ts)::INT
           AS place,
       run_uuid, ts, f, x, y, z
FROM (
    SELECT * FROM match_force_to_position
    WINDOW w AS (PARTITION BY run_uuid, robot_id ORDER BY ts)
    QUALIFY f > lag(f) OVER w AND f > lead(f) OVER w
)
JOIN forming_runs USING (run_uuid)
WHERE design_id IS NOT NULL
QUALIFY place <= 10
