-- The well-formed lines of the usable files, typed by column name.
WITH files AS (
    SELECT file_id, string_split_regex(content, '\r?\n') AS lines,
           [lower(trim(cell, ' ')) FOR cell IN string_split(lines[1], ',')] AS names
    FROM logger_files
    JOIN logger_schema_drift USING (file_id)
    WHERE status != 'broken'
), split AS (
    SELECT file_id, names, line_no,
           [nullif(trim(cell, ' '), '') FOR cell IN string_split(line, ',')] AS cells
    FROM (
        SELECT file_id, names, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM files
    )
)
SELECT file_id, line_no,
       cells[list_position(names, 'time')] AS time,
       try_cast(regexp_extract(
           cells[list_position(names, 'value')], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$'
       ) AS DOUBLE) AS value,
       cells[list_position(names, 'field')] AS field,
       try_cast(regexp_extract(cells[list_position(names, 'robot_id')], '^-?\d+$') AS BIGINT)
           AS robot_id,
       try_cast(regexp_extract(cells[list_position(names, 'run_uuid')], '^-?\d+$') AS BIGINT)
           AS run_uuid,
       cells[list_position(names, 'sensor_type')] AS sensor_type
FROM split
WHERE line_no > 1 AND len(cells) = len(names) AND robot_id IS NOT NULL AND run_uuid IS NOT NULL
