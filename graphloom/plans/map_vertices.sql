-- Starting distances from the hub.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e)
SELECT id, CASE WHEN id = 8800000000000000017 THEN 0.0::DOUBLE ELSE 'inf'::DOUBLE END AS distance FROM v
