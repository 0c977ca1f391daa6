-- Reciprocity-weighted local coefficient, computed edge by edge.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e), d AS (SELECT DISTINCT src, dst FROM e),
arc AS (SELECT src AS id, dst AS nbr FROM d UNION ALL SELECT dst, src FROM d),
m AS (SELECT id, nbr, count(*) AS mult FROM arc WHERE id <> nbr GROUP BY id, nbr),
deg AS (SELECT id, count(*) AS k FROM m GROUP BY id),
t AS (SELECT arc.id, sum(x.mult) AS total
      FROM arc JOIN m x ON x.id = arc.id JOIN m y ON y.id = arc.nbr AND y.nbr = x.nbr
      GROUP BY arc.id)
SELECT v.id, CASE WHEN k > 1 THEN coalesce(total, 0)::DOUBLE / (2 * k * (k - 1)) ELSE 0.0 END AS coefficient
FROM v LEFT JOIN deg USING (id) LEFT JOIN t USING (id)
