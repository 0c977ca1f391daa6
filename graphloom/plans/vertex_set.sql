-- Vertex table of the network graph with the listed flag.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
ends AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
flagged AS (SELECT vertex_id AS id, true AS listed FROM net_vertices UNION ALL SELECT id, false FROM ends)
SELECT id, bool_or(listed) AS listed FROM flagged GROUP BY id
