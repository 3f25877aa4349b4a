WITH ids AS (
    SELECT did, src, count(*) AS records,
           CASE WHEN records >= 20 THEN 1 WHEN records >= 3 THEN 0.2 ELSE 0.05 END::DOUBLE AS frac
    FROM device_events
    WHERE dt BETWEEN '2018-09-09' AND '2018-09-15'
    GROUP BY did, src
)
SELECT did, src, DATE '2018-09-15' AS dt, records, 1 / frac AS weight
FROM ids
WHERE ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(frac * 4294967296)
