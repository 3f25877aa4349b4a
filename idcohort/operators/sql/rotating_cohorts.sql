WITH candidates AS (
    SELECT DISTINCT did, src, dt + (6 - dayofweek(dt))::INTEGER AS dt FROM device_events
)
SELECT *
FROM candidates
WHERE ('0x' || left(md5('42|' || src || '|' || dt || '|' || did), 8))::BIGINT
      < floor(0.05 * 4294967296)
