-- Distinct directed edges with their row counts.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT src, dst, count(*)::BIGINT AS multiplicity FROM e GROUP BY src, dst
