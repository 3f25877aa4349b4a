SELECT *
FROM device_events e
WHERE src IN ('bid_main', 'trial a=b/2') AND dt = '2018-09-18'
  AND did IN (SELECT did FROM device_events
              WHERE src = e.src AND dt BETWEEN '2018-09-09' AND '2018-09-15')
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
