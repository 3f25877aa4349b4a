WITH records AS (
    SELECT 'device_events' AS origin, event_id AS record_id, did, src, dt, ts, app_id, price,
           NULL::DOUBLE AS lat, NULL::DOUBLE AS lon
    FROM device_events
    UNION ALL
    SELECT 'location_pings', ping_id, did, src, dt, ts, app_id, NULL, geo.lat, geo.lon
    FROM location_pings
)
SELECT *
FROM records
WHERE dt BETWEEN '2018-09-16' AND '2018-09-22'
  AND did IN (SELECT did FROM id_cohorts WHERE src = 'bid_main' AND dt = '2018-09-15')
