WITH ids AS (
    SELECT src, dt, count(*) AS n,
           ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296) AS drawn
    FROM device_events
    WHERE did IS NOT NULL AND dt IS NOT NULL
    GROUP BY src, dt, did
)
SELECT src, dt, count(*) AS true_ids, sum(n)::BIGINT AS true_records,
       20 * count(*) FILTER (drawn) AS est_ids,
       20 * coalesce(sum(n) FILTER (drawn), 0)::BIGINT AS est_records,
       20 * sqrt(0.95 * coalesce(sum(n * n) FILTER (drawn), 0)::DOUBLE) AS se_records
FROM ids
GROUP BY src, dt
