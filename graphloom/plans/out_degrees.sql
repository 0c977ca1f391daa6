-- Distinct targets per source.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src AS id, count(DISTINCT dst)::BIGINT AS out_degree FROM e GROUP BY src
