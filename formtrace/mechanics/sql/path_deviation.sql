-- The distance of the forming robot's positions from the nearest segment of the design's path.
WITH segments AS (
    SELECT design_id, x AS sx, y AS sy, z AS sz, coalesce(lead(x) OVER w - x, 0) AS dx,
           coalesce(lead(y) OVER w - y, 0) AS dy, coalesce(lead(z) OVER w - z, 0) AS dz
    FROM planned_paths
    WHERE isfinite(x) AND isfinite(y) AND isfinite(z)
    WINDOW w AS (PARTITION BY design_id ORDER BY point_id)
), projected AS (
    SELECT *, least(1, greatest(0, ((x - sx) * dx + (y - sy) * dy + (z - sz) * dz)
                                   / nullif(dx * dx + dy * dy + dz * dz, 0))) AS t
    FROM position_samples
    JOIN forming_runs USING (run_uuid)
    JOIN segments USING (design_id)
    WHERE robot_id = 1
), deviations AS (
    SELECT run_uuid, design_id, ts,
           min(sqrt((x - sx - t * dx) ^ 2 + (y - sy - t * dy) ^ 2 + (z - sz - t * dz) ^ 2)) AS away
    FROM projected
    GROUP BY ALL
)
SELECT run_uuid, design_id, count(*) AS samples, avg(away) AS mean_deviation,
       sqrt(avg(away * away)) AS rms_deviation, max(away) AS max_deviation,
       count(*) FILTER (away > 1) AS samples_off_path
FROM deviations
GROUP BY ALL
