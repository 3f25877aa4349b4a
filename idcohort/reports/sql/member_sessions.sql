WITH marked AS (
    SELECT did, src, ts,
           ts > lag(ts) OVER (PARTITION BY did ORDER BY ts) + INTERVAL 30 MINUTE AS after_pause
    FROM device_events
    WHERE ts IS NOT NULL AND did IN (SELECT did FROM id_cohorts)
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY did ORDER BY ts) AS session_no
    FROM marked
)
SELECT did, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS records,
       count(DISTINCT src) AS sources
FROM numbered
GROUP BY did, session_no
