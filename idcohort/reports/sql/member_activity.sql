WITH members AS (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL),
activity AS (
    SELECT m.*, e.dt AS event_dt, ts, price, app_id,
           count(app_id) OVER (PARTITION BY m.src, m.dt, m.did, app_id) AS app_rows
    FROM members m
    LEFT JOIN device_events e ON e.src = m.src AND e.did = m.did AND e.dt - m.dt BETWEEN 1 AND 7
)
SELECT src, dt, did, count(event_dt) AS records, count(DISTINCT event_dt) AS active_days,
       min(ts) AS first_ts, max(ts) AS last_ts, sum(price)::DECIMAL(20, 4) AS price_sum,
       first(app_id ORDER BY app_rows DESC, app_id) AS top_app_id
FROM activity
GROUP BY src, dt, did
