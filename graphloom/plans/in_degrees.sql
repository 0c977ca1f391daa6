-- Distinct sources per target.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT dst AS id, count(DISTINCT src)::BIGINT AS in_degree FROM e GROUP BY dst
