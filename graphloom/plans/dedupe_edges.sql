-- One edge per direction with the cheapest usable weight.
SELECT src, dst, min(CASE WHEN isnan(weight) THEN NULL ELSE weight END) AS weight
FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst
