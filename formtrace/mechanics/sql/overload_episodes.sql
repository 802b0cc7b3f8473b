-- The samples from a force above 1500 N until the next below 1300 N.
SELECT run_uuid, robot_id, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS samples,
       max(f) AS peak_force, lows < all_lows AS recovered
FROM (
    SELECT * FROM (
        SELECT *, count_if(f < 1300) OVER (PARTITION BY run_uuid, robot_id ORDER BY ts) AS lows,
               count_if(f < 1300) OVER (PARTITION BY run_uuid, robot_id) AS all_lows
        FROM force_samples
    )
    QUALIFY max(f) OVER (PARTITION BY run_uuid, robot_id, lows ORDER BY ts) > 1500
)
GROUP BY run_uuid, robot_id, lows, all_lows
