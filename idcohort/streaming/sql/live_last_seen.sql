SELECT did, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts,
       first(src ORDER BY ts DESC, src) AS last_src
FROM device_events
WHERE ts IS NOT NULL AND did IN (SELECT did FROM id_cohorts)
GROUP BY did
