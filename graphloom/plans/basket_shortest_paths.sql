-- Quantity-weighted distances from part 1 over the basket graph.
WITH RECURSIVE li AS (SELECT l_orderkey, l_linenumber, l_partkey, l_quantity FROM lineitem
            WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL),
raw AS (SELECT a.l_partkey AS src, b.l_partkey AS dst, b.l_quantity AS weight FROM li a JOIN li b
        ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1),
v AS (SELECT src AS id FROM raw UNION SELECT dst FROM raw),
w AS (SELECT src, dst, min(weight) AS weight FROM raw WHERE weight IS NOT NULL AND NOT isnan(weight) GROUP BY src, dst),
d(id, dist) USING KEY (id) AS (
    SELECT id, 0::DOUBLE FROM v WHERE id = 1
  UNION ALL
    SELECT w.dst, min(d.dist + w.weight)
    FROM d JOIN w ON w.src = d.id LEFT JOIN recurring.d o ON o.id = w.dst
    WHERE d.dist + w.weight < coalesce(o.dist, 'inf'::DOUBLE)
    GROUP BY w.dst)
SELECT v.id, coalesce(dist, 'inf'::DOUBLE) AS distance FROM v LEFT JOIN d USING (id)
