SELECT * FROM device_events WHERE dt BETWEEN '2018-09-09' AND '2018-09-15'
