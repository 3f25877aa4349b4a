SELECT * FROM device_events WHERE dt = '2018-09-18'
