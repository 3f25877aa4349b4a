WITH cohorts AS (
    SELECT src, dt, count(DISTINCT did) AS members FROM id_cohorts GROUP BY src, dt
)
SELECT c.src, c.dt, members,
       count(DISTINCT e.did) AS population,
       count(DISTINCT m.did) AS members_seen,
       members - members_seen AS strays,
       members_seen / nullif(population, 0) AS rate
FROM cohorts c
LEFT JOIN device_events e ON e.src = c.src AND c.dt - e.dt BETWEEN 0 AND 6
LEFT JOIN id_cohorts m ON m.src = c.src AND m.dt = c.dt AND m.did = e.did
GROUP BY c.src, c.dt, members
