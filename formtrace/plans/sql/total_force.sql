-- The magnitude of each robot's force at every instant.
SELECT run_uuid, ts,
       sqrt(fx_1 * fx_1 + fy_1 * fy_1 + fz_1 * fz_1) AS f1_total,
       sqrt(fx_2 * fx_2 + fy_2 * fy_2 + fz_2 * fz_2) AS f2_total
FROM aligned_channels
