-- Pauses of more than five seconds, and whether the run has a tick inside.
SELECT run_uuid, robot_id, sensor_type, previous_ts AS gap_start, ts AS gap_end,
       ts - previous_ts AS gap_ms,
       EXISTS (
           SELECT 1 FROM sensor_ticks AS other
           WHERE other.run_uuid = gap.run_uuid AND other.ts > gap.previous_ts AND other.ts < gap.ts
       ) AS others_active
FROM sensor_ticks AS gap
WHERE ts - previous_ts > 5000
