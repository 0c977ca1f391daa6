-- One-row profile of the network graph.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e), d AS (SELECT DISTINCT src, dst FROM e), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst), tri AS (SELECT x.a AS t1, x.b AS t2, y.b AS t3 FROM u x JOIN u y ON x.b = y.a JOIN u z ON z.a = x.a AND z.b = y.b)
SELECT (SELECT count(*) FROM v)::BIGINT AS vertices,
       (SELECT count(*) FROM e)::BIGINT AS edge_rows,
       (SELECT count(*) FROM d)::BIGINT AS distinct_edges,
       (SELECT count(*) FROM d WHERE src = dst)::BIGINT AS self_loops,
       (SELECT count(*) FROM d x JOIN d y ON x.src = y.dst AND x.dst = y.src WHERE x.src < x.dst)::BIGINT AS reciprocal_pairs,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT src FROM d))::BIGINT AS no_out_edge,
       (SELECT count(*) FROM v WHERE id NOT IN (SELECT dst FROM d))::BIGINT AS no_in_edge,
       (SELECT count(*) FROM tri)::BIGINT AS triangles
