-- Every usable edge row with unit weight.
SELECT src, dst, 1.0::DOUBLE AS weight FROM net_edges WHERE src IS NOT NULL AND dst IS NOT NULL
