WITH parsed AS (
    SELECT request_id, src, coalesce(frac, 0.05) AS frac, coalesce(salt, 42) AS salt,
           CASE WHEN regexp_full_match(id_from, '\d{4}-\d\d-\d\d') AND id_from >= '0001'
                THEN try_cast(id_from AS DATE) END AS first_day,
           CASE WHEN regexp_full_match(id_to, '\d{4}-\d\d-\d\d') AND id_to >= '0001'
                THEN try_cast(id_to AS DATE) END AS last_day
    FROM weekly_requests
), checked AS (
    SELECT *, CASE WHEN coalesce(src, '') = '' THEN 'bad_source'
                   WHEN first_day IS NULL OR last_day IS NULL THEN 'bad_date'
                   WHEN first_day > last_day THEN 'bad_range'
                   WHEN isnan(frac) OR frac < 0 OR frac > 1 THEN 'bad_fraction'
                   ELSE 'ok' END AS status
    FROM parsed
)
SELECT request_id, status,
       CASE WHEN status = 'ok' THEN count(DISTINCT did) END AS ids_in,
       CASE WHEN status = 'ok' THEN count(DISTINCT did) FILTER (
           ('0x' || left(md5(salt || '|' || did), 8))::BIGINT < floor(frac * 4294967296)
       ) END AS ids_kept
FROM checked r
LEFT JOIN device_events e ON e.src = r.src AND e.dt BETWEEN first_day AND last_day
GROUP BY request_id, status
