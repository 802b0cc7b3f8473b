-- The observations outside their channel's quartile fences.
SELECT run_uuid, robot_id, field, ts, value,
       q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM observations
JOIN (
    SELECT run_uuid, robot_id, field,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.75) AS q3
    FROM observations
    GROUP BY ALL
) USING (run_uuid, robot_id, field)
WHERE value < lower_fence OR value > upper_fence
