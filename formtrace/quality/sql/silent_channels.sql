-- The channels of each run that have no observation.
SELECT run_uuid, robot_id, field, count(ts) AS blank_rows,
       if(count(ts) = 0, 'absent', 'blank') AS status
FROM (
    SELECT *, unnest(['x', 'y', 'z', 'fx', 'fy', 'fz']) AS field
    FROM (SELECT DISTINCT run_uuid, unnest([1, 2])::BIGINT AS robot_id FROM clean_rows)
)
LEFT JOIN clean_rows USING (run_uuid, robot_id, field)
GROUP BY run_uuid, robot_id, field
HAVING count(value) = 0
