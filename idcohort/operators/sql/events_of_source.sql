SELECT * FROM device_events WHERE src = 'o''feed'
