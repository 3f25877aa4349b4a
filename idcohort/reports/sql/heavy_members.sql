WITH members AS (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL)
SELECT m.src, m.dt,
       row_number() OVER (PARTITION BY m.src, m.dt ORDER BY count(*) DESC, m.did)::INTEGER AS place,
       m.did, count(*) AS records,
       count(*) / sum(count(*)) OVER (PARTITION BY m.src, m.dt) AS share
FROM members m
JOIN device_events e ON e.src = m.src AND e.did = m.did AND e.dt - m.dt BETWEEN 1 AND 7
GROUP BY m.src, m.dt, m.did
QUALIFY place <= 10
