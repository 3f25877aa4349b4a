SELECT src, dt_log, year(dt_log)::INTEGER AS log_year, count(*) AS records,
       count(DISTINCT did) AS ids, min(dt) AS min_dt, max(dt) AS max_dt
FROM device_events
WHERE src <> ''
GROUP BY src, dt_log
