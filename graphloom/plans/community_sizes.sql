-- Size of every label-propagation community.
WITH e AS (SELECT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL),
v AS (SELECT vertex_id AS id FROM net_vertices UNION SELECT src FROM e UNION SELECT dst FROM e),
d AS (SELECT DISTINCT src, dst FROM e WHERE src <> dst),
arc AS (SELECT src AS id, dst AS nbr FROM d UNION ALL SELECT dst, src FROM d),
l0 AS (SELECT id, id AS label FROM v),
l1 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l0 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l0 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l2 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l1 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l1 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l3 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l2 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l2 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l4 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l3 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l3 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l5 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l4 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l4 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l6 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l5 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l5 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l7 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l6 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l6 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l8 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l7 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l7 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l9 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l8 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l8 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id)),
l10 AS MATERIALIZED (
  SELECT p.id, coalesce(w.label, p.label) AS label
  FROM l9 p LEFT JOIN (
    SELECT arc.id, n.label FROM arc JOIN l9 n ON n.id = arc.nbr GROUP BY arc.id, n.label
    QUALIFY row_number() OVER (PARTITION BY arc.id ORDER BY count(*) DESC, n.label) = 1
  ) w USING (id))
SELECT label, count(*)::BIGINT AS size FROM l10 GROUP BY label
