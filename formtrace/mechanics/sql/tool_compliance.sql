-- Per work cell, the least ratio of lift to force at or below which half of all force lies.
WITH loaded AS (
    SELECT *, 2 * sum(f) OVER (PARTITION BY cell_id ORDER BY lift / f)
                  >= sum(f) OVER (PARTITION BY cell_id) AS past_half
    FROM layered_samples
    WHERE isfinite(f) AND f > 0
), fitted AS (
    SELECT *, min(lift / f) FILTER (past_half) OVER (PARTITION BY cell_id) AS compliance
    FROM loaded
)
SELECT cell_id, count(*) AS samples, count(DISTINCT run_uuid) AS runs, compliance,
       median(abs(lift)) AS median_before, median(abs(lift - compliance * f)) AS median_after
FROM fitted
GROUP BY ALL
