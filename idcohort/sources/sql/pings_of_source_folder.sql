SELECT * FROM location_pings WHERE src = '0417'
