-- Triangles of the undirected simple network graph.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst), tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b)
SELECT count(*)::BIGINT AS triangles FROM tri
