-- Runs, runtime and distance by starting day and work cell, with subtotals.
SELECT ['date_cell', 'date', 'cell', 'all'][1 + grouping(date, cell_id)] AS grain, date, cell_id,
       count(*) AS runs, sum(total_runtime_s) AS runtime_s, sum(total_distance) AS distance
FROM (SELECT *, strftime(epoch_ms(run_starttime), '%Y-%m-%d') AS date FROM run_summary)
LEFT JOIN forming_runs USING (run_uuid)
GROUP BY CUBE (date, cell_id)
HAVING count(*) > 0
