"""Domain-agnostic DataFrame operators: joins, scans, search and model calls."""
