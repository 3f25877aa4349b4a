SELECT * FROM device_events WHERE src = 'bid_main' AND dt = '2018-09-18'
