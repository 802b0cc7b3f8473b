-- The rows that each run has in the raw table and in each processed one.
SELECT table_name, run_uuid, row_count FROM publish_processed_tables
UNION ALL
SELECT 'load_cell_raw', run_uuid, count(*) FROM refresh_raw_readings GROUP BY ALL
