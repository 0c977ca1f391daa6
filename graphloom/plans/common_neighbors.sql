-- Shared neighbours of every linked pair, by neighbourhood intersection.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
n AS (SELECT a AS id, b AS nbr FROM u UNION ALL SELECT b, a FROM u)
SELECT u.a, u.b, count(n2.nbr)::BIGINT AS common
FROM u LEFT JOIN n n1 ON n1.id = u.a LEFT JOIN n n2 ON n2.id = u.b AND n2.nbr = n1.nbr
GROUP BY u.a, u.b
