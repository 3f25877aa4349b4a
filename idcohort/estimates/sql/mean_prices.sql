WITH per_id AS (
    SELECT src, market, count(*) AS n, sum(price)::DOUBLE AS spend,
           (sum(sum(price)) OVER whole)::DOUBLE / sum(count(*)) OVER whole AS mean_price
    FROM device_events
    WHERE price IS NOT NULL
      AND ('0x' || left(md5('42|' || did), 8))::BIGINT < floor(0.05 * 4294967296)
    GROUP BY src, market, did
    WINDOW whole AS (PARTITION BY src, market)
)
SELECT src, market, count(*) AS ids, sum(n)::BIGINT AS records, mean_price,
       CASE WHEN ids > 1 THEN sqrt(0.95 * sum((spend - mean_price * n) ** 2)) / records END AS se
FROM per_id
GROUP BY src, market, mean_price
