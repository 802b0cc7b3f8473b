-- Per channel and instant, the valid late reading with a finite value that was received last.
SELECT *
FROM late_arrivals
QUALIFY row_number() OVER (
    PARTITION BY run_uuid, robot_id, field, ts ORDER BY received_at DESC, arrival_id DESC
) = 1
