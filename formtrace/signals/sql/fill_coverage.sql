-- The observed share of each column of the wide table, and how late it starts and early it ends.
SELECT run_uuid, channel, cells, count(ts) AS measured, count(ts) / cells AS measured_share,
       min(ts - first_ts) AS lead_in_ms, min(last_ts - ts) AS lead_out_ms
FROM (
    SELECT run_uuid, channel, count(*) AS cells, min(ts) AS first_ts, max(ts) AS last_ts
    FROM cell_neighbours
    GROUP BY ALL
)
LEFT JOIN (SELECT run_uuid, field || '_' || robot_id AS channel, ts FROM observations)
    USING (run_uuid, channel)
GROUP BY run_uuid, channel, cells
