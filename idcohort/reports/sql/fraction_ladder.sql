WITH ids AS (
    SELECT src, did, count(*) FILTER (dt BETWEEN '2018-09-16' AND '2018-09-22') AS next_rows
    FROM device_events
    WHERE did IS NOT NULL
    GROUP BY src, did
    HAVING bool_or(dt BETWEEN '2018-09-09' AND '2018-09-15')
), rungs AS (
    SELECT *, ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(pct / 100 * 4294967296) AS drawn
    FROM (SELECT *, unnest([1, 5, 10, 20, 100]) AS pct FROM ids)
)
SELECT src, pct, count(*) FILTER (drawn) AS ids_kept,
       coalesce(sum(next_rows) FILTER (drawn), 0)::BIGINT AS records
FROM rungs
GROUP BY src, pct
