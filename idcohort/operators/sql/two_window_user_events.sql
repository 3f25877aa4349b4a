SELECT *
FROM events
WHERE ts::DATE BETWEEN '2024-01-15' AND '2024-01-21'
  AND user_id IN (SELECT user_id FROM events WHERE ts::DATE BETWEEN '2024-01-08' AND '2024-01-14')
  AND ('0x' || left(md5('124|' || user_id), 8))::BIGINT < floor(0.2 * 4294967296)
