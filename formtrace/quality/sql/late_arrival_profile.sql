-- Late readings by what they do to the observations and by how long they took.
SELECT effect,
       CASE WHEN delay_ms <= 60000 THEN 'minute'
            WHEN delay_ms <= 3600000 THEN 'hour'
            WHEN delay_ms <= 86400000 THEN 'day'
            WHEN delay_ms <= 604800000 THEN 'week'
            ELSE 'longer' END AS "within",
       count(*) AS arrivals, count(DISTINCT run_uuid) AS runs, max(delay_ms) AS max_delay_ms
FROM (
    SELECT run_uuid, CAST(floor(epoch_us(received_at) / 1000) AS BIGINT) - ts AS delay_ms,
           CASE WHEN early.value IS NULL THEN 'addition'
                WHEN early.value = late.value THEN 'resend'
                ELSE 'correction' END AS effect
    FROM late_arrivals late
    LEFT JOIN observations early USING (run_uuid, robot_id, field, ts)
)
GROUP BY ALL
