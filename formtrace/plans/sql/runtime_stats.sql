-- First and last instant of each robot in each run.
SELECT run_uuid, robot_id, min(ts) AS run_starttime, max(ts) AS run_endtime,
       (max(ts) - min(ts)) / 1000 AS total_runtime_s
FROM clean_rows
GROUP BY ALL
