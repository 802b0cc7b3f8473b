-- The two robots compared at every instant.
SELECT run_uuid, ts, sqrt((x_1 - x_2) ^ 2 + (y_1 - y_2) ^ 2 + (z_1 - z_2) ^ 2) AS tool_gap,
       fx_1 + fx_2 AS net_fx, fy_1 + fy_2 AS net_fy, fz_1 + fz_2 AS net_fz,
       sqrt(net_fx ^ 2 + net_fy ^ 2 + net_fz ^ 2) AS net_force,
       sqrt(fx_2 ^ 2 + fy_2 ^ 2 + fz_2 ^ 2) / nullif(sqrt(fx_1 ^ 2 + fy_1 ^ 2 + fz_1 ^ 2), 0)
           AS support_ratio
FROM aligned_channels
