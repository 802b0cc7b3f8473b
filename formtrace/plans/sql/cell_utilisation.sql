-- Each cell's day is cut wherever a session starts or ends, and those under way are counted.
WITH ticks AS (
    SELECT *, count(*) FILTER (pause > 15000) OVER (PARTITION BY run_uuid ORDER BY ts) AS session
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY run_uuid ORDER BY ts) AS pause
        FROM (SELECT DISTINCT run_uuid, ts FROM valid_readings)
    )
), spans AS (
    SELECT cell_id, run_uuid, day,
           greatest(first_ts, day) AS since, least(last_ts, day + 86400000) AS till
    FROM (
        SELECT cell_id, run_uuid, first_ts, last_ts, unnest(generate_series(
            CAST(floor(first_ts / 86400000) AS BIGINT) * 86400000, last_ts, 86400000
        )) AS day
        FROM (
            SELECT run_uuid, min(ts) AS first_ts, max(ts) AS last_ts
            FROM ticks
            GROUP BY run_uuid, session
        )
        JOIN forming_runs USING (run_uuid)
        WHERE cell_id IS NOT NULL
    )
), pieces AS (
    SELECT *, lead(cut) OVER (PARTITION BY cell_id, day ORDER BY cut) - cut AS ms
    FROM (SELECT cell_id, day, since AS cut FROM spans UNION SELECT cell_id, day, till FROM spans)
), counted AS (
    SELECT cell_id, day, cut, ms, count(DISTINCT run_uuid) AS runs,
           count_if(since <= cut AND cut < till) AS active
    FROM pieces JOIN spans USING (cell_id, day)
    GROUP BY ALL
)
SELECT cell_id, strftime(epoch_ms(day), '%Y-%m-%d') AS date, runs,
       sum(IF(active >= 1, ms, 0)) / 1000 AS busy_s,
       sum(IF(active >= 2, ms, 0)) / 1000 AS overlap_s,
       sum(IF(active >= 1, ms, 0)) / 86400000 AS utilisation
FROM counted
GROUP BY ALL
