"""Vector indexing and search over car descriptions, and recommendations for buyers."""
