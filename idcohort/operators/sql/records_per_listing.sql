SELECT e.*
FROM device_events e
JOIN (SELECT did FROM id_cohorts WHERE src = 'bid_main' AND dt = '2018-09-15') c ON c.did = e.did
WHERE e.src = 'bid_main' AND e.dt = '2018-09-18'
