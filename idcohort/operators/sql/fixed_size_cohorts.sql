WITH candidates AS (
    SELECT DISTINCT did, src, dt + (6 - dayofweek(dt))::INTEGER AS dt
    FROM device_events
    WHERE did IS NOT NULL AND dt IS NOT NULL
)
SELECT did, src, dt, count(*) OVER (PARTITION BY src, dt) AS population,
       population / least(population, 100) AS weight
FROM candidates
QUALIFY row_number() OVER (PARTITION BY src, dt ORDER BY md5('42|' || did), did) <= 100
