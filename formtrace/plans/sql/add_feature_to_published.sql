-- Total acceleration and total jerk.
SELECT run_uuid, ts, a1, a2,
       sqrt((ax_1 - lag(ax_1) OVER w) ^ 2 + (ay_1 - lag(ay_1) OVER w) ^ 2
            + (az_1 - lag(az_1) OVER w) ^ 2) / ((ts - lag(ts) OVER w) / 1000) AS j1,
       sqrt((ax_2 - lag(ax_2) OVER w) ^ 2 + (ay_2 - lag(ay_2) OVER w) ^ 2
            + (az_2 - lag(az_2) OVER w) ^ 2) / ((ts - lag(ts) OVER w) / 1000) AS j2
FROM feature_table_by_run
WINDOW w AS (PARTITION BY run_uuid ORDER BY ts)
