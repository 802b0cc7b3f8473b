-- The raw rows that pass all checks.
SELECT * EXCLUDE (reason) FROM judged_readings WHERE reason IS NULL
