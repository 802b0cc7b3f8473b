-- The aligned channels with the six magnitudes.
SELECT run_uuid, ts, fx_1, fx_2, fy_1, fy_2, fz_1, fz_2, x_1, x_2, y_1, y_2, z_1, z_2,
       v1, v2, a1, a2, f1, f2
FROM feature_table_by_run
