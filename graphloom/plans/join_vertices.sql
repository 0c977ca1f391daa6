-- Out-degree of every vertex, 0 when it has none.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
deg AS (SELECT src AS id, count(DISTINCT dst)::BIGINT AS out_degree FROM e GROUP BY src)
SELECT v.id, coalesce(out_degree, 0)::BIGINT AS out_degree FROM v LEFT JOIN deg USING (id)
