WITH cleaned AS (
    SELECT *, lower(trim(did, ' ')) AS standard FROM device_events WHERE src = 'bid_remnant'
)
SELECT * EXCLUDE (standard)
FROM cleaned
WHERE dt BETWEEN '2018-09-16' AND '2018-09-22'
  AND standard IN (SELECT standard FROM cleaned WHERE dt BETWEEN '2018-09-09' AND '2018-09-15')
  AND regexp_full_match(standard, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
  AND standard <> '00000000-0000-0000-0000-000000000000'
  AND ('0x' || left(md5('42|' || standard), 8))::BIGINT < floor(0.2 * 4294967296)
