WITH last_runs(id_from, id_to, frac) AS (
    VALUES (DATE '2018-09-02', DATE '2018-09-08', 0.05),
           (DATE '2018-09-09', DATE '2018-09-15', 0.1),
           (DATE '2018-09-16', DATE '2018-09-22', 0)
)
SELECT DISTINCT did, src, id_to AS dt
FROM device_events e
JOIN last_runs ON e.dt BETWEEN id_from AND id_to
WHERE src = 'bid_main'
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(frac * 4294967296)
