-- Each run's five nearest force profiles, by comparing it with all others.
WITH profiles AS (
    SELECT run_uuid, list(mean_force ORDER BY phase) AS profile
    FROM phase_means
    GROUP BY run_uuid
    HAVING count(*) = 10
)
SELECT run_uuid,
       row_number() OVER (PARTITION BY run_uuid ORDER BY distance, neighbour_uuid)::INT AS place,
       neighbour_uuid, distance
FROM (
    SELECT own.run_uuid, other.run_uuid AS neighbour_uuid,
           list_distance(own.profile, other.profile) AS distance
    FROM profiles AS own
    JOIN profiles AS other ON own.run_uuid != other.run_uuid
)
QUALIFY place <= 5
