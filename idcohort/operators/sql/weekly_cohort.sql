SELECT DISTINCT did, src, DATE '2018-09-15' AS dt
FROM device_events e
WHERE src = 'bid_main' AND e.dt BETWEEN '2018-09-09' AND '2018-09-15'
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
