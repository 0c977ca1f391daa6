WITH RECURSIVE reach(id, since) AS (
  SELECT 8800000000000000017::BIGINT, min(observed_at) FROM net_edges
  UNION
  SELECT e.dst, e.observed_at FROM reach r JOIN net_edges e ON e.src = r.id AND e.observed_at >= r.since WHERE e.dst IS NOT NULL)
SELECT id, min(since) AS reached_at FROM reach WHERE id <> 8800000000000000017 GROUP BY id
