"""Data quality checks for duplicates, continuity breaks, gaps and orphan keys, and table repair."""
