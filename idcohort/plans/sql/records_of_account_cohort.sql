WITH source AS (SELECT * FROM device_events WHERE src = 'bid_main')
SELECT *
FROM source
WHERE dt BETWEEN '2018-09-16' AND '2018-09-22'
  AND account_id IN (SELECT account_id FROM source WHERE dt BETWEEN '2018-09-09' AND '2018-09-15')
  AND ('0x' || left(md5('42|' || account_id), 8))::BIGINT < floor(0.2 * 4294967296)
