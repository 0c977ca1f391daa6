-- Most frequent neighbour of every vertex with votes.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
arc AS (SELECT src AS id, dst AS nbr FROM d UNION ALL SELECT dst, src FROM d)
SELECT id, nbr AS label, count(*)::BIGINT AS votes FROM arc GROUP BY id, nbr
QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, nbr) = 1
