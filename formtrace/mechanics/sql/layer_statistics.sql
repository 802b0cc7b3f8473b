-- The forming robot's force samples by the layer nearest in height.
SELECT run_uuid, layer, count(*) AS samples, min(ts) AS first_ts, max(ts) AS last_ts,
       avg(f) AS mean_force, max(f) AS peak_force
FROM layered_samples
GROUP BY ALL
