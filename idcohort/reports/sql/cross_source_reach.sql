WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY src, dt) AS members
    FROM (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL)
)
SELECT m.src AS cohort_src, m.dt AS cohort_dt, e.src AS event_src, members,
       count(DISTINCT e.did) AS reached, count(*) AS records, reached / members AS reach
FROM sized m
JOIN device_events e ON e.did = m.did AND e.dt - m.dt BETWEEN 1 AND 7
GROUP BY m.src, m.dt, e.src, members
