-- Triangles through every vertex.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst), tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b),
corner AS (SELECT t1 AS id FROM tri UNION ALL SELECT t2 FROM tri UNION ALL SELECT t3 FROM tri),
c AS (SELECT id, count(*) AS n FROM corner GROUP BY id)
SELECT v.id, coalesce(n, 0)::BIGINT AS triangles FROM v LEFT JOIN c USING (id)
