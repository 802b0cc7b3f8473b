-- Runtime, and the distance over position samples, per run and robot.
SELECT run_uuid, robot_id, run_starttime, run_endtime, total_runtime_s,
       count(ts) AS positions, sum(length) AS distance
FROM runtime_stats
LEFT JOIN position_steps USING (run_uuid, robot_id)
GROUP BY ALL
