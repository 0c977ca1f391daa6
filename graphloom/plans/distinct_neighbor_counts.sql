-- Distinct neighbours of every vertex, either direction, self excluded.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
arc AS (SELECT src AS id, dst AS nbr FROM e WHERE src <> dst UNION ALL SELECT dst, src FROM e WHERE src <> dst),
k AS (SELECT id, count(DISTINCT nbr)::BIGINT AS k FROM arc GROUP BY id)
SELECT v.id, coalesce(k.k, 0)::BIGINT AS k FROM v LEFT JOIN k USING (id)
