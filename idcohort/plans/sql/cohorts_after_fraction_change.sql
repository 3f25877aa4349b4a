WITH settings AS (
    SELECT src, coalesce(frac, 0.05) AS share FROM source_settings
    WHERE share BETWEEN 0 AND 1 AND NOT isnan(share)
), weeks AS (
    SELECT src, dt + (6 - dayofweek(dt))::INTEGER AS dt, did, count(*) AS records
    FROM device_events
    WHERE src <> '' AND dt NOTNULL AND did NOTNULL
    GROUP BY ALL
), candidates AS (
    SELECT w.src, w.dt, coalesce(next.records, 0) AS records,
           ('0x' || left(md5('42|' || w.did), 8))::BIGINT AS draw,
           (draw < floor(0.1::DOUBLE * 4294967296))::INTEGER AS was_drawn,
           (draw < floor(coalesce(share, 0.1) * 4294967296))::INTEGER AS is_drawn
    FROM weeks w
    LEFT JOIN settings s ON s.src = w.src
    LEFT JOIN weeks next ON next.src = w.src AND next.did = w.did AND next.dt = w.dt + 7
)
SELECT src, dt, sum(was_drawn)::BIGINT AS ids_before, sum(is_drawn)::BIGINT AS ids_after,
       sum(was_drawn * records)::BIGINT AS records_before,
       sum(is_drawn * records)::BIGINT AS records_after
FROM candidates
GROUP BY src, dt
HAVING ids_before + ids_after > 0
