WITH cleaned AS (
    SELECT lower(trim(did, ' ')) AS did, src
    FROM device_events
    WHERE src = 'bid_remnant' AND dt BETWEEN '2018-09-09' AND '2018-09-15'
)
SELECT did, src, DATE '2018-09-15' AS dt, count(*) AS records
FROM cleaned
WHERE regexp_full_match(did, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}')
  AND did <> '00000000-0000-0000-0000-000000000000'
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.2 * 4294967296)
GROUP BY did, src
