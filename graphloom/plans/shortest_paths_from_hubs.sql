-- Weighted distances from each of the six hubs to the vertices they reach.
WITH RECURSIVE e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
w AS (SELECT src, dst, min(weight) AS weight FROM net_edges
      WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight) GROUP BY src, dst),
d(source, id, dist) USING KEY (source, id) AS (
    SELECT h.source, v.id, 0::DOUBLE FROM (VALUES (8800000000000000017), (8800000000000000101), (8800000000000000103), (8800000000000000107), (8800000000000000109), (8800000000000000113)) h(source) JOIN v ON v.id = h.source
  UNION ALL
    SELECT d.source, w.dst, min(d.dist + w.weight)
    FROM d JOIN w ON w.src = d.id LEFT JOIN recurring.d o ON o.source = d.source AND o.id = w.dst
    WHERE d.dist + w.weight < coalesce(o.dist, 'inf'::DOUBLE)
    GROUP BY d.source, w.dst)
SELECT source, id, dist AS distance FROM d
