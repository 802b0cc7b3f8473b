-- The observations after the late readings, and what became of each.
SELECT run_uuid, robot_id, field, ts, coalesce(late.value, stored.value) AS value,
       CASE WHEN stored.value IS NULL THEN 'inserted'
            WHEN late.value != stored.value THEN 'updated' ELSE 'kept' END AS outcome
FROM observations AS stored
FULL JOIN late_winners AS late USING (run_uuid, robot_id, field, ts)
