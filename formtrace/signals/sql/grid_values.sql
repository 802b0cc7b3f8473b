-- Each channel at the multiples of 250 ms that it observed or bridges within five seconds.
SELECT run_uuid, field || '_' || robot_id AS channel, ts, value
FROM observations
WHERE ts % 250 = 0
UNION ALL
SELECT run_uuid, channel, ts, a + (b - a) * (ts - ta) / (tb - ta)
FROM (
    SELECT *, unnest(range(floor(ta / 250)::BIGINT * 250 + 250, tb, 250)) AS ts
    FROM (
        SELECT run_uuid, field || '_' || robot_id AS channel, value AS a, ts AS ta,
               lead(value) OVER w AS b, lead(ts) OVER w AS tb
        FROM observations
        WINDOW w AS (PARTITION BY run_uuid, robot_id, field ORDER BY ts)
        QUALIFY tb - ta <= 5000
    )
)
