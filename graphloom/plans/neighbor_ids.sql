-- Sorted outgoing neighbour list of every vertex, repeats kept.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
lists AS (SELECT src AS id, list_sort(list(dst)) AS neighbors FROM e GROUP BY src)
SELECT v.id, coalesce(neighbors, []::BIGINT[]) AS neighbors FROM v LEFT JOIN lists USING (id)
