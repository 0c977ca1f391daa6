WITH e AS (SELECT DISTINCT src, dst FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
s AS (SELECT x.src AS a, y.dst AS b, count(*) AS support FROM e x JOIN e y ON x.dst = y.src WHERE x.src <> y.dst GROUP BY ALL),
r AS (SELECT a, CAST(row_number() OVER (PARTITION BY a ORDER BY support DESC, b) AS INTEGER) AS rank, b, support
      FROM s WHERE NOT EXISTS (SELECT 1 FROM e WHERE e.src = s.a AND e.dst = s.b))
SELECT a, rank, b, support FROM r WHERE rank <= 5
