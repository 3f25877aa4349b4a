SELECT DISTINCT did, src FROM device_events WHERE did IS NOT NULL
