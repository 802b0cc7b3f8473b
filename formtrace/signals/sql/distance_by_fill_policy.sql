-- Each robot's path length over four differently filled tables.
WITH filled AS (
    SELECT 'midpoint' AS policy, * FROM aligned_channels
    UNION ALL SELECT 'carry_forward', * FROM fill_carry_forward
    UNION ALL SELECT 'linear', * FROM fill_linear
    UNION ALL SELECT 'first_value_mean', * FROM fill_first_value_mean
), points AS (
    SELECT policy, run_uuid, ts, unnest([1, 2])::BIGINT AS robot_id,
           unnest([x_1, x_2]) AS x, unnest([y_1, y_2]) AS y, unnest([z_1, z_2]) AS z
    FROM filled
)
SELECT * FROM (
    SELECT run_uuid, robot_id, policy,
           sqrt((x - lag(x) OVER w) ^ 2 + (y - lag(y) OVER w) ^ 2 + (z - lag(z) OVER w) ^ 2) AS step
    FROM points
    WINDOW w AS (PARTITION BY policy, run_uuid, robot_id ORDER BY ts)
) PIVOT (sum(step) FOR policy IN ('midpoint', 'carry_forward', 'linear', 'first_value_mean'))
