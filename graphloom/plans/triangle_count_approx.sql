-- Triangles among hash-sampled pairs, scaled by 1 / p^3.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL), u AS (SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM e WHERE src <> dst),
s AS (SELECT * FROM u WHERE ('0x' || substr(md5(concat_ws(':', 745623, a, b)), 1, 8))::BIGINT < 0.5 * 4294967296)
SELECT count(*)::DOUBLE / 0.125 AS estimate
FROM s x JOIN s y ON x.b = y.a JOIN s z ON z.a = x.a AND z.b = y.b
