-- Each hot square with the least square that it is connected to.
WITH RECURSIVE hot AS MATERIALIZED (
    SELECT * FROM force_map
    WINDOW w AS (PARTITION BY design_id)
    QUALIFY mean_force > 1.1 * (sum(mean_force * samples) OVER w / sum(samples) OVER w)
), reached AS (
    SELECT design_id, grid_x, grid_y, [grid_x, grid_y] AS origin FROM hot
    UNION
    SELECT design_id, hot.grid_x, hot.grid_y, origin
    FROM reached
    JOIN hot USING (design_id)
    WHERE abs(hot.grid_x - reached.grid_x) <= 1 AND abs(hot.grid_y - reached.grid_y) <= 1
)
SELECT design_id, grid_x, grid_y, region[1] AS region_x, region[2] AS region_y,
       count(*) OVER r AS region_squares, max(peak_force) OVER r AS region_peak_force
FROM (SELECT design_id, grid_x, grid_y, min(origin) AS region FROM reached GROUP BY ALL)
JOIN hot USING (design_id, grid_x, grid_y)
WINDOW r AS (PARTITION BY design_id, region)
