-- The combinations of robot, field and sensor type in the raw rows.
SELECT robot_id, field, sensor_type, field || '_' || robot_id AS channel,
       count(*) AS row_count, count(DISTINCT run_uuid) AS run_count,
       coalesce(robot_id IN (1, 2) AND (
           field IN ('x', 'y', 'z') AND sensor_type = 'encoder'
           OR field IN ('fx', 'fy', 'fz') AND sensor_type = 'load_cell'
       ), false) AS expected
FROM judged_readings
GROUP BY robot_id, field, sensor_type
