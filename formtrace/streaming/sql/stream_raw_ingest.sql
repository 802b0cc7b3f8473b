-- The same rows as a full reload gives.
SELECT * FROM refresh_raw_readings
