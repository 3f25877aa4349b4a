SELECT DISTINCT o_custkey, o_orderstatus AS src, DATE '1996-12-31' AS dt
FROM orders
WHERE o_orderstatus = 'O' AND year(o_orderdate) = 1996
  AND ('0x' || left(md5('42|' || o_custkey), 8))::BIGINT < floor(0.1 * 4294967296)
