-- The observations after the late readings, with the arrival that each value came from.
SELECT run_uuid, robot_id, field, ts, coalesce(late.value, stored.value) AS value, arrival_id,
       floor(epoch_us(received_at) / 1000)::BIGINT - ts AS delay_ms
FROM observations AS stored
FULL JOIN late_winners AS late USING (run_uuid, robot_id, field, ts)
