-- Each phase mean with the quantiles over runs of equal design, material and thickness.
SELECT run_uuid, phase, mean_force, count(*) OVER w AS peer_runs,
       quantile_cont(mean_force, 0.1) OVER w AS p10, quantile_cont(mean_force, 0.5) OVER w AS p50,
       quantile_cont(mean_force, 0.9) OVER w AS p90
FROM phase_means
JOIN forming_runs USING (run_uuid)
WHERE design_id IS NOT NULL AND material IS NOT NULL AND NOT isnan(thickness_mm)
WINDOW w AS (PARTITION BY design_id, lower(trim(material, ' ')), thickness_mm, phase)
