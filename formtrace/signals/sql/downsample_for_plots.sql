-- First, last and extreme observations per channel and five seconds.
SELECT run_uuid, robot_id, field, floor(ts / 5000)::BIGINT * 5000 AS bucket_start,
       count(*) AS samples, arg_min(value, ts) AS start_value, arg_max(value, ts) AS end_value,
       min(value) AS min_value, max(value) AS max_value,
       first(ts ORDER BY value, ts) AS min_ts, first(ts ORDER BY value DESC, ts) AS max_ts,
       avg(value) AS mean_value
FROM observations
GROUP BY ALL
