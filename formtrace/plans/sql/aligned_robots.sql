-- The wide table with one row per robot.
SELECT run_uuid, ts, unnest([1, 2])::BIGINT AS robot_id,
       unnest([x_1, x_2]) AS x, unnest([y_1, y_2]) AS y, unnest([z_1, z_2]) AS z,
       unnest([fx_1, fx_2]) AS fx, unnest([fy_1, fy_2]) AS fy, unnest([fz_1, fz_2]) AS fz
FROM aligned_channels
