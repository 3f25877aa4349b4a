WITH members AS (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL),
member_days AS (SELECT *, unnest(range(1, 29))::INTEGER AS day_offset FROM members)
SELECT m.src, m.dt, day_offset,
       count(DISTINCT m.did) AS members,
       count(DISTINCT e.did) AS active_members,
       count(e.did) AS records,
       count(DISTINCT e.did) / count(DISTINCT m.did) AS retention
FROM member_days m
LEFT JOIN device_events e ON e.src = m.src AND e.did = m.did AND e.dt = m.dt + day_offset
GROUP BY m.src, m.dt, day_offset
