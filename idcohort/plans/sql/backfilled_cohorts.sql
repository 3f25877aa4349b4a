SELECT DISTINCT did, src, dt + (6 - dayofweek(dt))::INTEGER AS dt
FROM device_events
WHERE src <> '' AND dt IS NOT NULL
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
