SELECT src, did, min(dt) AS first_dt, max(dt) AS last_dt, count(DISTINCT dt) AS cohorts
FROM id_cohorts
WHERE did IS NOT NULL
GROUP BY src, did
