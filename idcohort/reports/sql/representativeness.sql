WITH members AS (SELECT DISTINCT src, dt, did FROM id_cohorts WHERE did IS NOT NULL),
following AS (
    SELECT c.src, c.dt, m.did IS NOT NULL AS sampled,
           unnest(['device_type', 'market', 'app_id']) AS attribute,
           unnest([device_type, market, app_id::VARCHAR]) AS value
    FROM (SELECT DISTINCT src, dt FROM id_cohorts) c
    JOIN device_events e ON e.src = c.src AND e.dt - c.dt BETWEEN 1 AND 7 AND e.did IS NOT NULL
    LEFT JOIN members m ON m.src = c.src AND m.dt = c.dt AND m.did = e.did
), shares AS (
    SELECT src, dt, attribute,
           count(*) / sum(count(*)) OVER whole AS full_share,
           count(*) FILTER (sampled)
               / nullif(sum(count(*) FILTER (sampled)) OVER whole, 0) AS sample_share
    FROM following
    GROUP BY src, dt, attribute, value
    WINDOW whole AS (PARTITION BY src, dt, attribute)
)
SELECT src, dt, attribute, count(*) AS full_values,
       count(*) FILTER (sample_share > 0) AS sample_values,
       sum(abs(sample_share - full_share)) / 2 AS distance
FROM shares
WHERE sample_share IS NOT NULL
GROUP BY src, dt, attribute
