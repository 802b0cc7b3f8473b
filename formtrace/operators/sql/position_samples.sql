-- The instants at which a robot has observations of all three coordinates.
SELECT *
FROM observations PIVOT (min(value) FOR field IN ('x', 'y', 'z'))
WHERE x + y + z IS NOT NULL
