-- Each run id after a trip through a double.
SELECT run_uuid, least(run_uuid::DOUBLE::HUGEINT, 9223372036854775807)::BIGINT AS rounded_id,
       rounded_id != run_uuid AS changed, count(*) OVER (PARTITION BY rounded_id) AS runs_merged,
       row_count
FROM (SELECT run_uuid, count(*) AS row_count FROM sensor_readings GROUP BY ALL)
WHERE run_uuid IS NOT NULL
