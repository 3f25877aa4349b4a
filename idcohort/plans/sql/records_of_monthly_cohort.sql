WITH source AS (SELECT * FROM device_events WHERE src = 'bid_main')
SELECT *
FROM source
WHERE dt BETWEEN '2018-10-01' AND '2018-10-31'
  AND did IN (SELECT did FROM source WHERE dt BETWEEN '2018-09-01' AND '2018-09-30')
  AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
