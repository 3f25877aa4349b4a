SELECT *
FROM device_events
WHERE dt = '2018-09-17'
  AND did IN (SELECT did FROM id_cohorts WHERE src = 'bid_main' AND dt = '2018-09-15')
