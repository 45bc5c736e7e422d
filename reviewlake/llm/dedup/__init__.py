"""Exact, near-duplicate and line-level text deduplication."""
