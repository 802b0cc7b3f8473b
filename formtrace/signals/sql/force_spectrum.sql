-- The mean squared Fourier coefficients over complete blocks of 64 grid values.
WITH terms AS (
    SELECT *, unnest(range(1, 33))::INT AS k, (ts - block * 16000) / 250 AS n
    FROM (SELECT *, floor(ts / 16000) AS block FROM grid_values WHERE channel LIKE 'f%')
), powers AS (
    SELECT run_uuid, channel, block, k,
           (sum(value * cos(2 * pi() * k * n / 64)) ^ 2
            + sum(value * sin(2 * pi() * k * n / 64)) ^ 2) / 4096 AS power
    FROM terms
    GROUP BY run_uuid, channel, block, k
    HAVING count(*) = 64
)
SELECT run_uuid, channel, k, k / 16 AS frequency_hz, count(*) AS blocks, avg(power) AS mean_power
FROM powers
GROUP BY ALL
