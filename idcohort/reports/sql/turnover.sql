WITH cohorts AS (
    SELECT src, dt, list_distinct(list(did)) AS ids FROM id_cohorts GROUP BY src, dt
), neighbours AS (
    SELECT *, lag(dt) OVER in_order AS previous_dt, lag(ids) OVER in_order AS previous_ids
    FROM cohorts
    WINDOW in_order AS (PARTITION BY src ORDER BY dt)
)
SELECT src, dt, previous_dt,
       len(list_intersect(ids, previous_ids)) AS stayed,
       len(ids) - stayed AS entered,
       len(previous_ids) - stayed AS departed,
       stayed / nullif(stayed + entered + departed, 0) AS similarity
FROM neighbours
WHERE previous_dt IS NOT NULL
