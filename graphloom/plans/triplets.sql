-- Edge rows with both endpoints' handle and kind.
SELECT e.src, e.dst, e.weight, e.observed_at,
       s.handle AS src_handle, s.kind AS src_kind, d.handle AS dst_handle, d.kind AS dst_kind
FROM net_edges e
LEFT JOIN net_vertices s ON s.vertex_id = e.src
LEFT JOIN net_vertices d ON d.vertex_id = e.dst
WHERE e.src IS NOT NULL AND e.dst IS NOT NULL
