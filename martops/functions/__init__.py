"""Column-level functions: JSON flattening, event fields, prices and HTML fields."""
