WITH RECURSIVE candidates AS (
    SELECT DISTINCT did, src, dt + (6 - dayofweek(dt))::INTEGER AS dt
    FROM device_events
    WHERE did IS NOT NULL AND dt IS NOT NULL
), population AS (
    SELECT *, md5('42|' || dt || '|' || did) AS draw_key,
           dense_rank() OVER (PARTITION BY src ORDER BY dt) AS step,
           ceil(count(*) OVER (PARTITION BY src, dt) / 20) AS target
    FROM candidates
), panel(step, src, dt, did, joined_dt) AS (
    SELECT 0::BIGINT, NULL::VARCHAR, NULL::DATE, NULL::VARCHAR, NULL::DATE
    UNION ALL
    SELECT w.step, w.src, w.dt, w.did, coalesce(p.joined_dt, w.dt)
    FROM population w
    LEFT JOIN panel p ON p.src = w.src AND p.did = w.did
    WHERE w.step = (SELECT max(step) + 1 FROM panel)
    QUALIFY p.did IS NOT NULL
         OR row_number() OVER (PARTITION BY w.src ORDER BY p.did IS NULL, draw_key, w.did) <= target
)
SELECT src, dt, did, joined_dt FROM panel WHERE step > 0
