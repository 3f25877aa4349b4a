WITH seeded AS (
    SELECT src, did, unnest(range(1, 21))::INTEGER AS seed FROM device_events WHERE did IS NOT NULL
), draws AS (
    SELECT *, ('0x' || left(md5(seed || '|' || did), 8))::BIGINT < floor(0.05 * 4294967296) AS drawn
    FROM seeded
)
SELECT src, seed,
       count(DISTINCT did) FILTER (drawn) AS ids_kept,
       count(*) FILTER (drawn) AS records_kept,
       ids_kept / count(DISTINCT did) AS id_share,
       records_kept / count(*) AS record_share
FROM draws
GROUP BY src, seed
