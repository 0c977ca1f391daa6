-- Product graph of the cluster graph within each weakly connected component.
WITH RECURSIVE d AS (SELECT DISTINCT src, dst FROM cluster_edges),
v AS (SELECT src AS id FROM d UNION SELECT dst FROM d),
arc AS (SELECT src AS a, dst AS b FROM d UNION SELECT dst, src FROM d),
c(id, component) USING KEY (id) AS (
    SELECT id, id FROM v
  UNION ALL
    SELECT arc.b, min(c.component)
    FROM c JOIN arc ON arc.a = c.id JOIN recurring.c o ON o.id = arc.b
    WHERE c.component < o.component
    GROUP BY arc.b),
ce AS (SELECT c.component, d.src, d.dst FROM d JOIN c ON c.id = d.src)
SELECT p.src AS a, q.src AS b, p.dst AS x, q.dst AS y FROM ce p JOIN ce q ON p.component = q.component
