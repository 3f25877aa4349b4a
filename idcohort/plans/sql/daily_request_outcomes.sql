WITH parsed AS (
    SELECT request_id, src,
           CASE WHEN regexp_full_match(id_date, '\d{4}-\d\d-\d\d') AND id_date >= '0001'
                THEN try_cast(id_date AS DATE) END AS cohort_dt,
           CASE WHEN regexp_full_match(record_day, '\d{4}-\d\d-\d\d') AND record_day >= '0001'
                THEN try_cast(record_day AS DATE) END AS event_dt
    FROM daily_requests
), members AS (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL)
SELECT request_id,
       CASE WHEN coalesce(r.src, '') = '' THEN 'bad_source'
            WHEN cohort_dt IS NULL OR event_dt IS NULL THEN 'bad_date'
            WHEN count(m.did) = 0 THEN 'no_cohort'
            ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN count(DISTINCT m.did) END AS members,
       CASE WHEN status = 'ok' THEN count(e.did) END AS records
FROM parsed r
LEFT JOIN members m ON m.src = r.src AND m.dt = cohort_dt
LEFT JOIN device_events e ON e.src = r.src AND e.dt = event_dt AND e.did = m.did
GROUP BY request_id, r.src, cohort_dt, event_dt
