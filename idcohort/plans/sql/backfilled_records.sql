WITH dated AS (
    SELECT e.*,
           (SELECT max(c.dt) FROM id_cohorts c WHERE c.src = e.src AND c.dt < e.dt) AS cohort_dt
    FROM device_events e
), sampled AS (
    SELECT d.*
    FROM dated d
    SEMI JOIN id_cohorts c ON c.src = d.src AND c.dt = d.cohort_dt AND c.did = d.did
)
SELECT * FROM sampled WHERE src <> ''
