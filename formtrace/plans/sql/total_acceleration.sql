-- The magnitude of each robot's acceleration at every instant.
SELECT run_uuid, ts,
       sqrt(ax_1 * ax_1 + ay_1 * ay_1 + az_1 * az_1) AS a1_total,
       sqrt(ax_2 * ax_2 + ay_2 * ay_2 + az_2 * az_2) AS a2_total
FROM motion_features
