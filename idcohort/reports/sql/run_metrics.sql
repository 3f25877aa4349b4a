WITH marked AS (
    SELECT src, did, dt BETWEEN '2018-09-09' AND '2018-09-15' AS in_week,
           dt = '2018-09-18' AS on_day,
           ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296) AS drawn
    FROM device_events
), kept AS (
    SELECT DISTINCT src, did, true AS kept FROM marked WHERE in_week AND drawn
)
SELECT src,
       count(*) FILTER (in_week) AS week_rows,
       count(*) FILTER (in_week AND did IS NULL) AS null_id_rows,
       count(DISTINCT did) FILTER (in_week) AS ids_in,
       count(DISTINCT did) FILTER (kept) AS ids_kept,
       count(*) FILTER (on_day) AS day_rows,
       count(*) FILTER (on_day AND kept) AS records_out
FROM marked
LEFT JOIN kept USING (src, did)
WHERE in_week OR on_day
GROUP BY src
