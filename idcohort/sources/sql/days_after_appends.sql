WITH stored AS (
    SELECT * FROM location_pings
    UNION ALL
    SELECT * FROM location_pings WHERE dt_log = '2018-09-15'
)
SELECT src, dt, count(*) AS records, count(DISTINCT ping_id) AS ping_ids
FROM stored
WHERE src <> ''
GROUP BY src, dt
