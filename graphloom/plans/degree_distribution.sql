-- Share of all vertices at each out-degree.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
deg AS (SELECT src, count(DISTINCT dst)::BIGINT AS degree FROM e GROUP BY src)
SELECT degree, count(*) / (SELECT count(*) FROM v) AS fraction FROM deg GROUP BY degree ORDER BY degree
