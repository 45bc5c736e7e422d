"""Batch jobs, organized by domain.

Each domain has modules of DataFrame transformations, a `queries` module that runs them on a
directory of exports, and a `sql` module with equivalent DuckDB reference queries for the tests.
"""
