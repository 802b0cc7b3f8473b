-- Each distinct finite value outside its channel's range.
SELECT DISTINCT run_uuid, channel, ts, value,
       if(value < min_value AND NOT isnan(min_value), 'low', 'high') AS side,
       abs(value - if(side = 'low', min_value, max_value)) AS excess, unit
FROM valid_readings
JOIN sensor_channels ON channel = field || '_' || robot_id
WHERE isfinite(value) AND (side = 'low' OR value > max_value)
