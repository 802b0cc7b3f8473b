-- The magnitude of each robot's velocity at every instant.
SELECT run_uuid, ts,
       sqrt(vx_1 * vx_1 + vy_1 * vy_1 + vz_1 * vz_1) AS v1_total,
       sqrt(vx_2 * vx_2 + vy_2 * vy_2 + vz_2 * vz_2) AS v2_total
FROM motion_features
