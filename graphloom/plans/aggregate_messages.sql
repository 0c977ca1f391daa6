-- Weight sent by every usable row to both endpoints, totalled per vertex.
WITH w AS (SELECT src, dst, weight FROM net_edges
           WHERE src IS NOT NULL AND dst IS NOT NULL AND weight IS NOT NULL AND NOT isnan(weight)),
m AS (SELECT src AS id, weight FROM w UNION ALL SELECT dst, weight FROM w)
SELECT id, count(*)::BIGINT AS messages, sum(weight) AS weight_sum FROM m GROUP BY id
