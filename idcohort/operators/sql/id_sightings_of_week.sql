SELECT did, src
FROM device_events
WHERE did IS NOT NULL AND dt BETWEEN '2018-09-09' AND '2018-09-15'
