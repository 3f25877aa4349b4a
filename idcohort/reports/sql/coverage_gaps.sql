WITH uncovered AS (
    SELECT d.*, d.dt - row_number() OVER (PARTITION BY d.src ORDER BY d.dt)::INTEGER AS stretch
    FROM (SELECT src, dt, count(*) AS n FROM device_events WHERE dt IS NOT NULL GROUP BY src, dt) d
    ANTI JOIN id_cohorts c ON c.src = d.src AND c.did IS NOT NULL AND d.dt - c.dt BETWEEN 1 AND 7
)
SELECT src, min(dt) AS first_dt, max(dt) AS last_dt, count(*) AS n_days, sum(n)::BIGINT AS records
FROM uncovered
GROUP BY src, stretch
