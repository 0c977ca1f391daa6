-- Vertices per weakly connected component, named by its least id.
WITH RECURSIVE e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
arc AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
c(id, component) USING KEY (id) AS (
    SELECT id, id FROM v
  UNION ALL
    SELECT arc.b, min(c.component)
    FROM c JOIN arc ON arc.a = c.id JOIN recurring.c o ON o.id = arc.b
    WHERE c.component < o.component
    GROUP BY arc.b)
SELECT component, count(*) AS size FROM c GROUP BY component
