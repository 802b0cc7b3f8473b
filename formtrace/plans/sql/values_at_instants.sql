-- Every channel at each request's first instant, interpolated between observations.
WITH asked AS (
    SELECT request_id, run_uuid, floor(epoch_us(from_time) / 1000)::BIGINT AS ts, unnest([
        'fx_1', 'fx_2', 'fy_1', 'fy_2', 'fz_1', 'fz_2', 'x_1', 'x_2', 'y_1', 'y_2', 'z_1', 'z_2'
    ]) AS channel
    FROM lookup_requests
), seen AS (
    SELECT run_uuid, field || '_' || robot_id AS channel, ts AS seen_ts, value FROM observations
), around AS (
    SELECT request_id, run_uuid, ts, channel,
           arg_max(value, seen_ts) FILTER (seen_ts <= ts) AS a,
           max(seen_ts) FILTER (seen_ts <= ts) AS ta,
           arg_min(value, seen_ts) FILTER (seen_ts > ts) AS b,
           min(seen_ts) FILTER (seen_ts > ts) AS tb
    FROM asked
    LEFT JOIN seen USING (run_uuid, channel)
    GROUP BY ALL
)
SELECT * FROM (
    SELECT request_id, run_uuid, ts, channel,
           coalesce(a + (b - a) * (ts - ta) / (tb - ta), a, b) AS filled
    FROM around
) PIVOT (min(filled) FOR channel IN (
    'fx_1', 'fx_2', 'fy_1', 'fy_2', 'fz_1', 'fz_2', 'x_1', 'x_2', 'y_1', 'y_2', 'z_1', 'z_2'
))
