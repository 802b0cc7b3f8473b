-- Each gap takes the nearest value within a second, the earlier on a tie.
SELECT * FROM (
    SELECT run_uuid, ts, channel,
           CASE WHEN ts - ta <= 1000 AND (tb IS NULL OR ts - ta <= tb - ts) THEN a
                WHEN tb - ts <= 1000 THEN b END AS filled
    FROM cell_neighbours
) PIVOT (min(filled) FOR channel IN (
    'fx_1', 'fx_2', 'fy_1', 'fy_2', 'fz_1', 'fz_2', 'x_1', 'x_2', 'y_1', 'y_2', 'z_1', 'z_2'
))
