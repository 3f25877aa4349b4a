WITH graded AS (
    SELECT src, dt_log, dt, '[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}' AS pattern,
           CASE WHEN did IS NULL THEN 'null'
                WHEN did = '00000000-0000-0000-0000-000000000000' THEN 'placeholder'
                WHEN regexp_full_match(did, pattern) THEN 'clean'
                WHEN regexp_full_match(lower(trim(did, ' ')), pattern) THEN 'fixable'
                ELSE 'junk' END AS quality
    FROM device_events
)
SELECT src, dt_log, count(*) AS records,
       count(*) FILTER (quality = 'null') AS null_ids,
       count(*) FILTER (quality = 'placeholder') AS placeholder_ids,
       count(*) FILTER (quality = 'clean') AS clean_ids,
       count(*) FILTER (quality = 'fixable') AS fixable_ids,
       count(*) FILTER (quality = 'junk') AS junk_ids,
       count(*) FILTER (dt IS NULL) AS undated
FROM graded
GROUP BY src, dt_log
