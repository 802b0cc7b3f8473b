-- Force and position samples of a robot at most 100 ms apart.
SELECT run_uuid, robot_id, force.ts AS force_ts, place.ts AS position_ts, f, x, y, z
FROM force_samples AS force
JOIN position_samples AS place USING (run_uuid, robot_id)
WHERE place.ts BETWEEN force.ts - 100 AND force.ts + 100
