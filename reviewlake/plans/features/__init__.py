"""Feature table jobs: generate descriptions from reviews with a language model and store them by key."""
