-- The error of estimating each observation from its two neighbours.
WITH neighbours AS (
    SELECT *, lag(value) OVER w AS a, lag(ts) OVER w AS ta,
           lead(value) OVER w AS b, lead(ts) OVER w AS tb
    FROM observations
    WINDOW w AS (PARTITION BY run_uuid, robot_id, field ORDER BY ts)
    QUALIFY ta IS NOT NULL AND tb IS NOT NULL
), errors AS (
    SELECT robot_id, field,
           unnest(['carry_forward', 'backward', 'midpoint', 'linear', 'nearest']) AS policy,
           abs(value - unnest([
               a, b, (a + b) / 2, a + (b - a) * (ts - ta) / (tb - ta), if(ts - ta <= tb - ts, a, b)
           ])) AS miss
    FROM neighbours
)
SELECT robot_id, field, policy, count(*) AS estimates, avg(miss) AS mean_error,
       sqrt(avg(miss * miss)) AS rms_error, max(miss) AS max_error
FROM errors
GROUP BY ALL
