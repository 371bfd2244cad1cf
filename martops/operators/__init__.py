"""Table operators: merges, checks, folder walks, lineage and run monitoring."""
