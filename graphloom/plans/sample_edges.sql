-- Seeded hash sample of the distinct directed edges.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL)
SELECT DISTINCT src, dst FROM e
WHERE ('0x' || substr(md5(concat_ws(':', 745623, src, dst)), 1, 8))::BIGINT < 0.5 * 4294967296
