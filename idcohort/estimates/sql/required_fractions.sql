WITH ids AS (
    SELECT src, dt + (6 - dayofweek(dt))::INTEGER AS saturday, count(*) AS n
    FROM device_events
    WHERE dt IS NOT NULL
      AND regexp_full_match(lower(trim(did, ' ')), '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
      AND trim(did, ' ') <> '00000000-0000-0000-0000-000000000000'
    GROUP BY src, saturday, did
)
SELECT src, saturday AS dt, count(*) AS ids, sum(n)::BIGINT AS records,
       1 + var_pop(n) / avg(n) ** 2 AS design_effect,
       count(*) / (count(*) + (0.05 * count(*)) ** 2) AS for_ids,
       sum(n * n) / (sum(n * n) + (0.05 * sum(n)) ** 2) AS for_records
FROM ids
GROUP BY src, saturday
