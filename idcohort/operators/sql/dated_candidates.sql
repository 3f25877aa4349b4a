SELECT DISTINCT did, src, DATE '2018-09-15' AS dt
FROM device_events e
WHERE did IS NOT NULL AND e.dt BETWEEN '2018-09-09' AND '2018-09-15'
