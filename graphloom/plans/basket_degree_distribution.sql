-- Share of parts at each out-degree of the next-line basket graph.
WITH li AS (SELECT l_orderkey, l_linenumber, l_partkey FROM lineitem
            WHERE l_orderkey IS NOT NULL AND l_linenumber IS NOT NULL AND l_partkey IS NOT NULL),
e AS (SELECT a.l_partkey AS src, b.l_partkey AS dst FROM li a JOIN li b
      ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
deg AS (SELECT src, count(DISTINCT dst)::BIGINT AS degree FROM e GROUP BY src)
SELECT degree, count(*) / (SELECT count(*) FROM v) AS fraction FROM deg GROUP BY degree ORDER BY degree
