"""Domain-agnostic DataFrame operators for merges, versioning, intervals, graphs and skew."""
