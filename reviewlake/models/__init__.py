"""Language and embedding models used by the jobs: hosted models and deterministic stubs."""
