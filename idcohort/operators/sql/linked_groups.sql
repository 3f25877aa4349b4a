WITH RECURSIVE links AS (
    SELECT *
    FROM (SELECT DISTINCT did, account_id FROM device_events)
    WHERE did IS NOT NULL AND account_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY did) <= 20 AND count(*) OVER (PARTITION BY account_id) <= 20
), reachable(did, other) AS (
    SELECT DISTINCT did, did FROM device_events WHERE did IS NOT NULL
    UNION
    SELECT r.did, b.did
    FROM reachable r
    JOIN links a ON a.did = r.other
    JOIN links b ON b.account_id = a.account_id
)
SELECT did, min(other) AS group_id, count(*) AS group_size,
       ('0x' || left(md5('42|' || group_id), 8))::BIGINT < floor(0.05 * 4294967296) AS drawn
FROM reachable
GROUP BY did
