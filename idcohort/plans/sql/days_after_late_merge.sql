SELECT src, dt,
       count(*) FILTER (dt_log <= dt) AS first_records,
       count(*) FILTER (dt_log > dt) AS late_records,
       count(*) AS records, count(DISTINCT did) AS ids
FROM device_events
SEMI JOIN (SELECT src, did FROM id_cohorts WHERE dt = '2018-09-15') USING (src, did)
WHERE src <> '' AND dt BETWEEN '2018-09-16' AND '2018-09-22'
GROUP BY src, dt
