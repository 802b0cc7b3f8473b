-- Each run with every problem that its entry in the register has.
SELECT run_uuid, problem, coalesce(readings, 0) AS readings
FROM (
    SELECT DISTINCT run_uuid, 'unregistered' AS problem
    FROM valid_readings ANTI JOIN forming_runs USING (run_uuid)
    UNION ALL
    SELECT run_uuid, 'no_readings' FROM forming_runs ANTI JOIN valid_readings USING (run_uuid)
    UNION ALL
    SELECT run_uuid, IF(design_id IS NULL, 'no_design', 'no_planned_path')
    FROM forming_runs ANTI JOIN planned_paths USING (design_id)
    UNION ALL
    SELECT run_uuid, 'no_cell' FROM forming_runs WHERE cell_id IS NULL
    UNION ALL
    SELECT run_uuid, 'no_sheet' FROM forming_runs
    WHERE material IS NULL OR thickness_mm IS NULL OR isnan(thickness_mm)
)
LEFT JOIN (SELECT run_uuid, count(*) AS readings FROM valid_readings GROUP BY ALL) USING (run_uuid)
