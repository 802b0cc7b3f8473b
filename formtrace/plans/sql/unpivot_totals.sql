-- The three total tables as long rows.
SELECT run_uuid, ts, unnest([1, 2])::BIGINT AS robot_id, 'velocity' AS quantity,
       unnest([v1_total, v2_total]) AS value
FROM total_velocity
UNION ALL
SELECT run_uuid, ts, unnest([1, 2])::BIGINT AS robot_id, 'acceleration' AS quantity,
       unnest([a1_total, a2_total]) AS value
FROM total_acceleration
UNION ALL
SELECT run_uuid, ts, unnest([1, 2])::BIGINT AS robot_id, 'force' AS quantity,
       unnest([f1_total, f2_total]) AS value
FROM total_force
