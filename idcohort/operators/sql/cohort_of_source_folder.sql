SELECT DISTINCT did, src, DATE '2018-09-08' AS dt
FROM location_pings p
WHERE src = 'geo_sdk' AND p.dt BETWEEN '2018-09-02' AND '2018-09-08'
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.1 * 4294967296)
