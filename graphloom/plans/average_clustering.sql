-- Mean textbook coefficient over all vertices.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst), tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
n AS (SELECT a AS id, b AS nbr FROM u UNION ALL SELECT b, a FROM u),
deg AS (SELECT id, count(*) AS k FROM n GROUP BY id),
corner AS (SELECT t1 AS id FROM tri UNION ALL SELECT t2 FROM tri UNION ALL SELECT t3 FROM tri),
c AS (SELECT id, count(*) AS t FROM corner GROUP BY id),
cc AS (SELECT v.id, CASE WHEN k > 1 THEN 2.0 * coalesce(t, 0) / (k * (k - 1)) ELSE 0.0 END::DOUBLE AS coefficient
       FROM v LEFT JOIN deg USING (id) LEFT JOIN c USING (id))
SELECT count(*)::BIGINT AS vertices, avg(coefficient) AS average FROM cc
