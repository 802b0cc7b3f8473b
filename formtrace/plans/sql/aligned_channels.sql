-- The wide table, each gap filled with the mean of the values before and after it.
SELECT * FROM (
    SELECT run_uuid, ts, channel,
           coalesce((a + b) / 2, a, b) AS filled
    FROM cell_neighbours
) PIVOT (min(filled) FOR channel IN (
    'fx_1', 'fx_2', 'fy_1', 'fy_2', 'fz_1', 'fz_2', 'x_1', 'x_2', 'y_1', 'y_2', 'z_1', 'z_2'
))
