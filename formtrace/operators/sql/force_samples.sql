-- The instants at which a robot has observations of all three force components.
SELECT *, sqrt(fx * fx + fy * fy + fz * fz) AS f
FROM observations PIVOT (min(value) FOR field IN ('fx', 'fy', 'fz'))
WHERE f IS NOT NULL
