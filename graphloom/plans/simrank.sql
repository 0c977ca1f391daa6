-- SimRank over the cluster graph, ten unrolled rounds from the dense identity.
WITH e AS (SELECT DISTINCT src, dst FROM cluster_edges),
v AS (SELECT src AS id FROM e UNION SELECT dst FROM e),
din AS (SELECT dst AS id, count(*) AS d FROM e GROUP BY dst),
s0 AS (SELECT x.id AS a, y.id AS b, (x.id = y.id)::DOUBLE AS s FROM v x, v y),
s1 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s0 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s2 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s1 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s3 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s2 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s4 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s3 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s5 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s4 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s6 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s5 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s7 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s6 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s8 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s7 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s9 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s8 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d),
s10 AS MATERIALIZED (
  SELECT p.dst AS a, q.dst AS b,
         CASE WHEN p.dst = q.dst THEN 1.0 ELSE sum(t.s) / (i.d * j.d) * 0.8 END::DOUBLE AS s
  FROM s9 t JOIN e p ON p.src = t.a JOIN e q ON q.src = t.b
  JOIN din i ON i.id = p.dst JOIN din j ON j.id = q.dst
  GROUP BY p.dst, q.dst, i.d, j.d)
SELECT a, b, s AS score FROM s10 WHERE s > 0
