"""Incremental jobs. Each run processes the data that arrived since the previous run, updates its tables and returns."""
