-- The correlation of fz_1 with fz_2 at each lag.
SELECT *, row_number() OVER (
           PARTITION BY run_uuid ORDER BY round(abs(correlation), 13) DESC, abs(lag_ms), lag_ms
       ) = 1 AS is_best
FROM (
    SELECT one.run_uuid, lag_ms, count(*) AS pairs, corr(one.value, two.value) AS correlation
    FROM (SELECT *, unnest(range(-1000, 1001, 250)) AS lag_ms FROM grid_values) AS one
    JOIN grid_values AS two ON two.run_uuid = one.run_uuid AND two.ts = one.ts + lag_ms
    WHERE one.channel = 'fz_1' AND two.channel = 'fz_2'
    GROUP BY ALL
    HAVING count(*) >= 10 AND min(one.value) < max(one.value) AND min(two.value) < max(two.value)
)
