SELECT *
FROM device_events
WHERE dt BETWEEN '2018-09-09' AND '2018-09-15'
  AND did IN (SELECT did FROM device_events WHERE dt BETWEEN '2018-09-02' AND '2018-09-08')
  AND ('0x' || left(md5('124|' || did), 8))::BIGINT < floor(0.2 * 4294967296)
