WITH ids AS (
    SELECT did, src, count(*) AS records,
           (sum(count(*)) OVER (PARTITION BY src) // 20)::BIGINT AS budget
    FROM device_events
    WHERE did IS NOT NULL AND dt BETWEEN '2018-09-09' AND '2018-09-15'
    GROUP BY did, src
)
SELECT did, src, DATE '2018-09-15' AS dt, records,
       (sum(records) OVER in_draw_order)::BIGINT AS running_records, budget
FROM ids
WHERE records <= budget
WINDOW in_draw_order AS (PARTITION BY src ORDER BY md5('42|' || did), did)
QUALIFY running_records <= budget
