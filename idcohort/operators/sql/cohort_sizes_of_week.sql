SELECT src, DATE '2018-09-15' AS dt, count(DISTINCT did) AS members
FROM device_events e
WHERE e.dt BETWEEN '2018-09-09' AND '2018-09-15'
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
GROUP BY src
