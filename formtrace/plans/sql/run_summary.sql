-- Start, stop, runtime and distance of each run over both robots.
SELECT run_uuid, min(run_starttime) AS run_starttime, max(run_endtime) AS run_endtime,
       (max(run_endtime) - min(run_starttime)) / 1000 AS total_runtime_s,
       count(run_starttime) AS robots,
       max(distance) FILTER (robot_id = 1) AS distance_1,
       max(distance) FILTER (robot_id = 2) AS distance_2,
       sum(distance) AS total_distance
FROM total_distance
LEFT JOIN runtime_stats USING (run_uuid, robot_id)
GROUP BY run_uuid
