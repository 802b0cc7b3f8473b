-- Per run and instant, the plausible channels with a finite value.
SELECT run_uuid, ts, list(channel ORDER BY channel) AS channels,
       list(value ORDER BY channel) AS channel_values
FROM (
    SELECT run_uuid, ts, field || '_' || robot_id AS channel, min(value) AS value
    FROM judged_readings
    WHERE run_uuid IS NOT NULL AND ts IS NOT NULL AND isfinite(value) AND robot_id >= 1
      AND regexp_full_match(field, '[a-z]+')
    GROUP BY ALL
)
GROUP BY ALL
