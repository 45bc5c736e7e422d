"""Models trained on the dealer's own data."""
