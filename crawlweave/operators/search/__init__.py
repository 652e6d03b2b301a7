"""Full-text indexing and search."""
