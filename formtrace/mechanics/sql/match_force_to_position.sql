-- Each force sample with the nearest position sample within a second.
SELECT force.run_uuid, force.robot_id, force.ts, f, place.ts AS position_ts, x, y, z
FROM force_samples AS force
LEFT JOIN position_samples AS place
    ON place.run_uuid = force.run_uuid AND place.robot_id = force.robot_id
   AND place.ts BETWEEN force.ts - 1000 AND force.ts + 1000
QUALIFY row_number() OVER (
    PARTITION BY force.run_uuid, force.robot_id, force.ts
    ORDER BY abs(place.ts - force.ts), place.ts
) = 1
