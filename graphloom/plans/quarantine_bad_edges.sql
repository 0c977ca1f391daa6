-- Edge rows unusable for weighted jobs, with the first reason that applies.
SELECT * FROM (
  SELECT src, dst, weight, observed_at,
         CASE WHEN src IS NULL THEN 'null_src' WHEN dst IS NULL THEN 'null_dst'
              WHEN weight IS NULL THEN 'null_weight' WHEN isnan(weight) THEN 'nan_weight' END AS reason
  FROM net_edges) WHERE reason IS NOT NULL
