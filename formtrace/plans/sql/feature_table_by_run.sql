-- All channels, their derivatives and the magnitudes.
SELECT *,
       sqrt(vx_1 ^ 2 + vy_1 ^ 2 + vz_1 ^ 2) AS v1,
       sqrt(vx_2 ^ 2 + vy_2 ^ 2 + vz_2 ^ 2) AS v2,
       sqrt(ax_1 ^ 2 + ay_1 ^ 2 + az_1 ^ 2) AS a1,
       sqrt(ax_2 ^ 2 + ay_2 ^ 2 + az_2 ^ 2) AS a2,
       sqrt(fx_1 ^ 2 + fy_1 ^ 2 + fz_1 ^ 2) AS f1,
       sqrt(fx_2 ^ 2 + fy_2 ^ 2 + fz_2 ^ 2) AS f2
FROM motion_features
