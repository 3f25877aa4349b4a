WITH settings AS (
    SELECT src, coalesce(frac, 0.05) AS frac, coalesce(salt, 42) AS salt
    FROM source_settings
    WHERE src <> '' AND coalesce(num_files, 50) >= 1
)
SELECT DISTINCT did, src, DATE '2018-09-15' AS dt
FROM device_events e
JOIN settings USING (src)
WHERE e.dt BETWEEN '2018-09-09' AND '2018-09-15' AND frac BETWEEN 0 AND 1 AND NOT isnan(frac)
  AND ('0x' || left(md5(salt || '|' || did), 8))::BIGINT < floor(frac * 4294967296)
