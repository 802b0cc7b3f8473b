-- Each observation against the median of itself and three neighbours on either side.
SELECT run_uuid, robot_id, field, ts, value, local_median,
       abs(value - local_median) > 4.4478 * list_median([abs(v - local_median) FOR v IN near])
           AS is_spike,
       if(is_spike, local_median, value) AS despiked
FROM (
    SELECT *, list(value) OVER w AS near, median(value) OVER w AS local_median
    FROM observations
    WINDOW w AS (
        PARTITION BY run_uuid, robot_id, field ORDER BY ts ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING
    )
)
