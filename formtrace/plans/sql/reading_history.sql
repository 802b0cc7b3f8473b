-- Every value that a reading has had, with the span of time in which it held.
WITH entries AS (
    SELECT run_uuid, robot_id, field, ts, value, arrival_id, received_at AS valid_from
    FROM late_arrivals
    QUALIFY arrival_id
        = max(arrival_id) OVER (PARTITION BY run_uuid, robot_id, field, ts, received_at)
    UNION ALL
    SELECT *, NULL, NULL FROM observations
), openings AS (
    SELECT *
    FROM entries
    QUALIFY value IS DISTINCT FROM lag(value) OVER (
        PARTITION BY run_uuid, robot_id, field, ts ORDER BY valid_from NULLS FIRST
    )
)
SELECT run_uuid, robot_id, field, ts, CAST(row_number() OVER reading AS INT) AS version,
       value, arrival_id, valid_from, lead(valid_from) OVER reading AS valid_to
FROM openings
WINDOW reading AS (PARTITION BY run_uuid, robot_id, field, ts ORDER BY valid_from NULLS FIRST)
