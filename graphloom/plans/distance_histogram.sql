-- Vertices per hop distance from the hub, plus the unreachable count.
WITH hops AS (
WITH RECURSIVE e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e), w AS (SELECT DISTINCT src, dst, 1.0::DOUBLE AS weight FROM e),
d(id, dist) USING KEY (id) AS (
    SELECT id, 0::DOUBLE FROM v WHERE id = 8800000000000000017
  UNION ALL
    SELECT w.dst, min(d.dist + w.weight)
    FROM d JOIN w ON w.src = d.id LEFT JOIN recurring.d o ON o.id = w.dst
    WHERE d.dist + w.weight < coalesce(o.dist, 'inf'::DOUBLE)
    GROUP BY w.dst)
SELECT v.id, coalesce(dist, 'inf'::DOUBLE) AS distance FROM v LEFT JOIN d USING (id)
)
SELECT CASE WHEN distance < 'inf'::DOUBLE THEN distance::BIGINT END AS hops, count(*)::BIGINT AS vertices
FROM hops GROUP BY 1
