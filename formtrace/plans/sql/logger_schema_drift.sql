-- How each file's header differs from the expected names.
SELECT file_id,
       list_sort([n FOR n IN expected IF NOT list_contains(names, n)]) AS missing,
       list_sort(list_distinct([n FOR n IN names IF NOT list_contains(expected, n)])) AS extra,
       list_sort(list_distinct([n FOR n IN names IF len([m FOR m IN names IF m = n]) > 1]))
           AS doubled,
       CASE WHEN len(missing) > 0 OR list_has_any(doubled, expected) THEN 'broken'
            WHEN len(extra) > 0 THEN 'extended' ELSE 'ok' END AS status
FROM (
    SELECT file_id, ['time', 'value', 'field', 'robot_id', 'run_uuid', 'sensor_type'] AS expected,
           string_split(string_split_regex(coalesce(content, ''), '\r?\n')[1], ',') AS cells,
           [lower(trim(cell, ' ')) FOR cell IN cells IF trim(cell, ' ') != ''] AS names
    FROM logger_files
)
